"""Test that sessionization shuffles events once, deduplicates them and spreads skewed 30-minute buckets across tasks."""

import random
import re

import pytest
from pyspark.sql.functions import unix_seconds

from tests.helpers import (
    assert_same_rows,
    make_checkout,
    counting_rows,
    make_event,
    make_input_df,
    write_tables,
)
from tillstar.behavior.visits import sessionize
from tillstar.events import SESSION_TIMEOUT_SECONDS
from tillstar.sources.inputs import read_events

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_DEVICES = 500

# Ten views per device within ten minutes.
BROWSING_EVENTS = [
    make_event(
        f"e{device}-{minute}",
        time_stamp=60 * minute,
        device_id=f"d{device}",
        current_url=f"/{minute}",
    )
    for device in range(NUM_DEVICES)
    for minute in range(10)
]
EXPECTED_SESSIONS = [
    (f"d{device}", 1, 0, 540, 10, 10, 0, "/0") for device in range(NUM_DEVICES)
]


def sessionize_with_epoch_times(events_df):
    return sessionize(events_df).withColumns(
        {column: unix_seconds(column) for column in ("started_at", "ended_at")}
    )


def test_events_are_shuffled_once_regardless_of_input_order(spark, tmp_path):
    events = BROWSING_EVENTS + BROWSING_EVENTS[::20]
    random.Random(7).shuffle(events)
    with counting_rows(spark) as row_counts:
        assert_same_rows(
            sessionize_with_epoch_times(
                read_events(spark, write_tables(tmp_path, {"raw_event": events}))
            ),
            EXPECTED_SESSIONS,
        )
    assert row_counts["shuffled"] < len(events) + 2 * NUM_DEVICES


def test_heavily_duplicated_event_is_deduplicated_before_shuffle(spark, tmp_path):
    events = BROWSING_EVENTS + len(BROWSING_EVENTS) * BROWSING_EVENTS[:1]
    with counting_rows(spark) as row_counts:
        assert_same_rows(
            sessionize_with_epoch_times(
                read_events(spark, write_tables(tmp_path, {"raw_event": events}))
            ),
            EXPECTED_SESSIONS,
        )
    assert row_counts["shuffled"] < len(BROWSING_EVENTS) + 2 * NUM_DEVICES


@pytest.mark.parametrize(("seconds_apart", "is_burst"), [(1, True), (60, False)])
def test_only_bursts_are_partitioned_by_event_id(
    spark, capsys, seconds_apart, is_burst
):
    bot_events = [
        make_event(f"p{i}", time_stamp=i * seconds_apart, device_id="robot")
        for i in range(1_500)
    ]
    sessions_df = sessionize_with_epoch_times(
        make_input_df(
            spark, "raw_event", BROWSING_EVENTS + bot_events + bot_events[::2]
        )
    )
    sessions_df.explain()
    assert (
        bool(
            re.search(r"Exchange hashpartitioning\(.*event_id", capsys.readouterr().out)
        )
        == is_burst
    )
    assert_same_rows(
        sessions_df,
        [
            *EXPECTED_SESSIONS,
            ("robot", 1, 0, 1_499 * seconds_apart, 1_500, 1_500, 0, None),
        ],
    )


@pytest.mark.parametrize("among_others", [False, True])
def test_edge_case_events_yield_same_sessions_with_and_without_skew(
    spark, among_others
):
    edge_case_events = [
        make_event("b", time_stamp=-1, device_id="odd", current_url="/second"),
        make_event("a", None, -1, device_id="odd"),
        make_checkout("c", SESSION_TIMEOUT_SECONDS - 1, device_id="odd"),
        make_event(
            None,
            time_stamp=2 * SESSION_TIMEOUT_SECONDS,
            device_id="odd",
            current_url="/no-id",
        ),
        make_event(
            "reused",
            time_stamp=2 * SESSION_TIMEOUT_SECONDS,
            device_id="odd",
            current_url="/one",
        ),
        make_event(
            "reused",
            time_stamp=2 * SESSION_TIMEOUT_SECONDS,
            device_id="odd",
            current_url="/other",
        ),
        make_event("reused", None, 0, device_id=" ", current_url=""),
        make_event("timeless", time_stamp=None, device_id="odd"),
        make_event("blank", device_id=""),
        make_event("anonymous"),
    ]
    expected = [
        ("odd", 1, -1, SESSION_TIMEOUT_SECONDS - 1, 3, 1, 1, None),
        (
            "odd",
            2,
            2 * SESSION_TIMEOUT_SECONDS,
            2 * SESSION_TIMEOUT_SECONDS,
            3,
            3,
            0,
            "/no-id",
        ),
        (" ", 1, 0, 0, 1, 0, 0, ""),
    ]
    other_events, other_sessions = (
        (BROWSING_EVENTS, EXPECTED_SESSIONS) if among_others else ([], [])
    )
    assert_same_rows(
        sessionize_with_epoch_times(
            make_input_df(spark, "raw_event", 2 * edge_case_events + other_events)
        ),
        expected + other_sessions,
    )


@pytest.mark.parametrize("events", [[], [make_event("anonymous")]])
def test_empty_input_or_missing_device_id_yields_no_sessions(spark, events):
    assert_same_rows(
        sessionize_with_epoch_times(make_input_df(spark, "raw_event", events)), []
    )
