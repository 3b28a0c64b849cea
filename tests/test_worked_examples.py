"""Test report, audit and behavior queries against hand-calculated results on a small dataset.

All data is synthetic. The January rate is 2 USD per EUR, and February has no exchange rates. The sales are:

    order  buyer  day    store  country   lines                                 USD
    o1     ann    1 Jan  1      Aland     2 rings at 10.00, a chain at "5,00"   40 + 1000
    o2     bob    3 Jan  1      Borea     a ring at 30.00, 3 chains at 1.00     30 + 3
    o3     ann    5 Feb  2      unknown   a stud without a price                null
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import (
    NEW_YEAR_EPOCH,
    assert_same_rows,
    make_checkout,
    make_event,
    member,
    collect_dicts,
    write_tables,
)
from tillstar.catalog import get_all_queries
from tillstar.functions.times import DAY

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
GOLD = [{"option_label": "alloy", "value_label": "gold"}]
URL = "https://quorvella.de/ring"
ASH = ("AA", "Aland", "North", "Ash")
BIRCH = ("BB", "Borea", "North", "Birch")


def shop():
    def make_location(values):
        return dict(zip(("country_code", "country_name", "region", "city"), values))

    def make_order(number, offset_seconds, customer_id, cart, **columns):
        ids = {
            "order_id": f"o{number}",
            "user_id_db": customer_id,
            "ip": f"{number}.0.0.1",
        }
        return make_checkout(
            f"c{number}", NEW_YEAR_EPOCH + offset_seconds, cart, **ids, **columns
        )

    def make_fetch(fetch_id, product_id, attempt, status_code):
        response = {"status_code": status_code, "url": URL, "html": "<h1>Name</h1>"}
        return {
            "fetch_id": fetch_id,
            "product_id": product_id,
            "attempt": attempt,
            **response,
        }

    device_1 = {"device_id": "d1", "store_id": "1"}
    device_2 = {"device_id": "d2", "store_id": "2"}
    device_2["export_date"] = date(2024, 2, 5)
    eur_cart = [member("ring", 2, "10.00", "€", GOLD), member("chain", 1, "5,00", "€")]
    duplicate_order = make_order(
        1, 100, "ann", eur_cart, local_time="2024-01-01 01:01:40", **device_1
    )
    shown = "product_detail_recommendation_visible"
    clicked = "product_view_all_recommend_clicked"
    usd_cart = [member("ring", 1, "30.00"), member("chain", 3, "1.00")]
    return {
        "raw_event": [
            make_event(
                "v1",
                product_id="ring",
                utm_source=" Mail ",
                current_url=URL,
                **device_1,
            ),
            make_event(
                "a1",
                "add_to_cart_action",
                NEW_YEAR_EPOCH + 10,
                product_id="ring",
                **device_1,
            ),
            make_event(
                "r1", shown, NEW_YEAR_EPOCH + 20, viewing_product_id="ring", **device_1
            ),
            make_event(
                "r2", shown, NEW_YEAR_EPOCH + 21, viewing_product_id="ring", **device_1
            ),
            make_event(
                "r3",
                clicked,
                NEW_YEAR_EPOCH + 22,
                viewing_product_id="ring",
                **device_1,
            ),
            duplicate_order,
            duplicate_order,
            make_order(
                2, 2 * DAY, "bob", usd_cart, export_date=date(2024, 1, 5), **device_1
            ),
            make_event(
                "v2",
                time_stamp=NEW_YEAR_EPOCH + 35 * DAY,
                product_id="ring",
                **device_2,
            ),
            make_order(
                3,
                35 * DAY + 5,
                "ann",
                [member("stud", 1, "on request", "zł")],
                **device_2,
            ),
        ],
        "raw_ip_location": [{"ip": "1.0.0.1", **make_location(ASH)}] * 2
        + [{"ip": "2.0.0.1", **make_location(BIRCH)}],
        "ip_ranges": [
            {
                "range_id": 1,
                "start_num": 2**24,
                "end_num": 2**24 + 9,
                **make_location(("AX", *ASH[1:])),
            }
        ],
        "raw_product": [{"product_id": "ring", "product_name": "Ring"}],
        "page_fetches": [
            make_fetch(1, "ring", 0, 200),
            make_fetch(2, "chain", 0, 503),
            make_fetch(3, "chain", 1, 404),
        ],
        "exchange_rate_monthly": [
            {
                "currency_code": code,
                "rate_month": JAN,
                "exchange_rate_to_usd": Decimal(rate),
            }
            for code, rate in (("USD", 1), ("EUR", 2))
        ],
        "landing_lines": [
            {"file_name": name, "line_no": 1, "line": "{}"}
            for name in (
                "raw/event/a.jsonl.gz",
                "raw/event/b.json",
                "raw/other/c.jsonl.gz",
            )
        ],
    }


EXPECTED = {
    "kpi_summary": [(1073, 3, 2, 8)],
    "kpi_summary_without_robots": [(1073, 3, 2, 8)],
    "revenue_trend": [(2024, 1, 1073, 2, 4, 0), (2024, 2, None, 1, 1, 1)],
    "revenue_by_store": [
        ("1", "Quorvella Germany", 1073, 7, 2),
        ("2", "Quorvella Store 2", None, 1, 1),
    ],
    "revenue_by_country": [
        ("AA", "Aland", 1040, 1),
        ("BB", "Borea", 33, 1),
        (None, None, None, 1),
    ],
    "revenue_by_region": [
        ("Aland", "North", 1040, 1),
        ("Borea", "North", 33, 1),
        (None, None, None, 1),
    ],
    "customer_distribution": [("Aland", 1), ("Borea", 1), (None, 1)],
    "revenue_by_option": [("alloy", "gold", 1, 2, 40)],
    "orders_by_local_hour": [
        ("1", 1, 1, 1, 1040),
        ("1", None, None, 1, 33),
        ("2", None, None, 1, None),
    ],
    "top_products_by_revenue": [
        (1, "chain", "Unknown Product chain", 1003, 4),
        (2, "ring", "Ring", 70, 3),
        (3, "stud", "Unknown Product stud", None, 1),
    ],
    "top_products_by_quantity": [
        (1, "chain", "Unknown Product chain", 1003, 4),
        (2, "ring", "Ring", 70, 3),
        (3, "stud", "Unknown Product stud", None, 1),
    ],
    "top_products_per_country": [
        ("Aland", 1, "chain", 1000, 1000 / 1040),
        ("Aland", 2, "ring", 40, 40 / 1040),
        ("Borea", 1, "ring", 30, 30 / 33),
        ("Borea", 2, "chain", 3, 3 / 33),
    ],
    "revenue_cube": [
        (False, False, False, None, None, None, 5, 3, 2, 1073),
        *(
            (
                by_month,
                by_store,
                by_country,
                month if by_month else None,
                store if by_store else None,
                *rest,
            )
            for by_month in (False, True)
            for by_store in (False, True)
            for by_country, month, store, *rest in (
                (False, JAN, "1", None, 4, 2, 2, 1073),
                (False, FEB, "2", None, 1, 1, 1, None),
                (True, JAN, "1", "Aland", 2, 1, 1, 1040),
                (True, JAN, "1", "Borea", 2, 1, 1, 33),
                (True, FEB, "2", None, 1, 1, 1, None),
            )
            if by_month or by_store or by_country
        ),
    ],
    "store_daily_revenue_trend": [
        ("1", date(2024, 1, 1), 1040, 1040, 1040),
        ("1", date(2024, 1, 2), 0, 1040, 1040),
        ("1", date(2024, 1, 3), 33, 1073, 1073),
        ("2", date(2024, 2, 5), 0, 0, 0),
    ],
    "order_totals": [
        ("o1", "c1", "1", datetime(2024, 1, 1, 0, 1, 40), 1, 2, 3, 1040),
        ("o2", "c2", "1", datetime(2024, 1, 3), 1, 2, 4, 33),
        ("o3", "c3", "2", datetime(2024, 2, 5, 0, 0, 5), 1, 1, 1, None),
    ],
    "raw_row_count": [(10,)],
    "ip_match_rate": [(6, 1, 5)],
    "dq_duplicate_keys": [
        ("event_id", "c1", 2, 1),
        ("order_id", "o1", 2, 1),
        ("ip", "1.0.0.1", 2, 1),
    ],
    "dq_fact_checks": [
        ("duplicate_sales_order_detail_key", "c1", 0, 2),
        ("duplicate_sales_order_detail_key", "c1", 1, 2),
        ("null_location_key", "c3", 0, 1),
    ],
    "dq_orphan_references": [
        ("ip", "3.0.0.1", 1),
        ("product", "chain", 2),
        ("product", "stud", 1),
        ("rate", "PLN|2024-02", 1),
    ],
    "join_fanout_audit": [("c1", 2, 2, 2, 16)],
    "price_format_audit": [
        ("c1", 1, "5,00", 500, "decimal_comma", 5),
        ("c3", 0, "on request", None, "unreadable", None),
    ],
    "currency_label_audit": [
        ("€", "EUR", 2, 1, True),
        ("$", "USD", 2, 1, True),
        ("zł", "PLN", 1, 1, False),
    ],
    "order_arrival_delays": [
        (JAN, 0, 1, 2, 1040, 0.5),
        (JAN, 2, 1, 2, 33, 1.0),
        (FEB, 0, 1, 1, None, 1.0),
    ],
    "ip_location_changes": [
        ("1.0.0.1", "country", *ASH, "AX", *ASH[1:]),
        ("2.0.0.1", "lost", *BIRCH, *[None] * 4),
    ],
    "crawl_outcome_counts": [
        ("crawl", "success", "title", None, 1),
        ("retry", "failed", "slug", "status_404", 1),
    ],
    "landed_file_routes": [
        ("raw/event/a.jsonl.gz", "raw_event", None, 1, 3),
        ("raw/event/b.json", None, "wrong_suffix", 1, 3),
        ("raw/other/c.jsonl.gz", None, "unknown_folder", 1, 3),
    ],
    "device_sessions": [
        ("d1", 1, datetime(2024, 1, 1), datetime(2024, 1, 1, 0, 1, 40), 6, 1, 1, URL),
        ("d1", 2, datetime(2024, 1, 3), datetime(2024, 1, 3), 1, 0, 1, None),
        ("d2", 1, datetime(2024, 2, 5), datetime(2024, 2, 5, 0, 0, 5), 2, 1, 1, None),
    ],
    "conversion_funnel": [("1", 1, 1, 1, 1.0), ("2", 1, 0, 0, 0.0)],
    "campaign_attribution": [("mail", None, 2, 1073), (None, None, 1, None)],
    "product_performance": [
        ("ring", 2, 2, 1, 3, 70),
        ("chain", 0, 0, 0, 4, 1003),
        ("stud", 0, 0, 0, 1, None),
    ],
    "recommendation_performance": [("ring", 2, 0, 1, 0.0, 0.5)],
    "products_bought_together": [("chain", "ring", 2, 2, 2, 1.5)],
    "customer_cohort_retention": [(JAN, 0, 2, 2, 1.0), (JAN, 5, 1, 2, 0.5)],
    "customer_value_scores": [
        ("ann", 0, 2, 1040, 3, 3, 3),
        ("bob", 33, 1, 33, 1, 1, 1),
    ],
    "identity_stitching": [
        (id_type, member_id, "ann", 2, 2)
        for id_type, member_id in (
            ("customer", "ann"),
            ("customer", "bob"),
            ("device", "d1"),
            ("device", "d2"),
        )
    ],
    "profile_raw_event": [(10, 0, 0, 0, 6, 6, 0, 0, 7, 6, 9, 5, 3, 2, 1, 3)],
    "profile_raw_ip_location": [(3, 0, 0, 0, 0, 0, 2, 2, 2, 1, 2)],
    "profile_raw_product": [(1, 0, 0, 1, 1, 1, 1, 1, 0, 0)],
    "approx_profile_raw_event": [
        ("event_id", 10, 0, 9),
        ("collection", 10, 0, 5),
        ("time_stamp", 10, 0, 9),
        ("ip", 10, 6, 3),
        ("user_id_db", 10, 6, 2),
        ("device_id", 10, 0, 2),
        ("store_id", 10, 0, 2),
        ("product_id", 10, 7, 1),
        ("order_id", 10, 6, 3),
        ("current_url", 10, 9, 1),
    ],
    "approx_active_devices": [
        ("1", JAN, 1, 1, 1),
        ("1", date(2024, 1, 3), 1, 1, 1),
        ("2", date(2024, 2, 5), 1, 1, 1),
    ],
    "approx_order_value_percentiles": [("1", 2, 33.0, 1040.0, 1040.0)],
    "stream_cart_conversion": [("a1", "d1", "ring", "c1", 90, False)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since each leaves most cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), shop())
    queries = get_all_queries()
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda query: collect_dicts(query(spark, data_dir)), queries[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
