"""Tests for role-based masking and masked exports. All addresses are synthetic."""

from tests import brute_force
from tests.helpers import assert_same_rows, collect_dicts, table_rows
from tillstar.governance.queries import masked_event_export
from tillstar.governance.views import mask_for_role
from tillstar.sources.inputs import create_literal_df


def test_only_admin_role_sees_unmasked_values(spark):
    df = create_literal_df(
        spark,
        [("maribel@postbox.example", "10.1.2.3", 5)],
        "email_address string, ip string, other int",
    )
    assert_same_rows(mask_for_role(df, "admin"), df)
    for role in ("viewer", "Admin", ""):
        assert_same_rows(
            mask_for_role(df, role), [("ma****@postbox.example", "10.1.2.0", 5)]
        )


def test_export_masks_pii_in_columns_and_payloads_and_preserves_other_values(
    spark, data_dir
):
    events = {row["event_id"]: row for row in table_rows(data_dir, "raw_event")}
    exported = collect_dicts(masked_event_export(spark, data_dir))

    assert sorted(row["event_id"] for row in exported) == sorted(events)
    for row in exported:
        source = events[row["event_id"]]
        payload = brute_force.parse_strict_json(source["payload_json"])
        masked_payload = row.pop("payload_json")
        assert row.items() <= brute_force.mask_record(source).items()
        if isinstance(payload, dict):
            assert brute_force.parse_strict_json(
                masked_payload
            ) == brute_force.mask_record(payload)
        else:
            assert masked_payload is None
