"""Test that models beat their baselines on the holdout period and that holdout data never leaks into training."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tests.helpers import (
    NEW_YEAR_EPOCH,
    assert_same_rows,
    run_sql_definition,
    make_event,
    make_input_df,
    collect_dicts,
    table_rows,
    write_tables,
)
from tillstar.functions.times import utc_midnight_epoch
from tillstar.learning import queries, recommendations, robots
from tillstar.sources.inputs import read_events

TRAINING_CUTOFF_EPOCH = utc_midnight_epoch(queries.TRAINING_CUTOFF)


def compute_roc_auc(rows):
    negatives = sorted(row["score"] for row in rows if not row["purchased"])
    positives = [row["score"] for row in rows if row["purchased"]]
    return sum(
        bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives
    ) / (2 * len(positives) * len(negatives))


def split_interactions(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in table_rows(data_dir, "raw_event"):
        is_interaction = row["collection"] in (
            "view_product_detail",
            "add_to_cart_action",
        )
        if (
            is_interaction
            and row["time_stamp"] is not None
            and row["user_id_db"]
            and row["product_id"]
        ):
            (train if row["time_stamp"] < TRAINING_CUTOFF_EPOCH else holdout)[
                row["user_id_db"]
            ].add(row["product_id"])
    return train, holdout


def count_daily_checkouts(data_dir):
    return Counter(
        (
            row["store_id"],
            datetime.fromtimestamp(row["time_stamp"], timezone.utc).date(),
        )
        for row in run_sql_definition(data_dir, "checkout_totals")
        if row["store_id"] is not None and row["time_stamp"] is not None
    )


@pytest.mark.parametrize(
    ("query", "cut", "evaluation_column"),
    [
        (queries.purchase_propensity, TRAINING_CUTOFF_EPOCH, "purchased"),
        (queries.product_recommendations, TRAINING_CUTOFF_EPOCH, "none"),
        (
            queries.store_order_forecast,
            utc_midnight_epoch(queries.FORECAST_START),
            "actual",
        ),
    ],
)
def test_predictions_ignore_holdout_events_and_duplicates(
    spark, sample_dir, tmp_path, query, cut, evaluation_column
):
    train = [
        row
        for row in table_rows(sample_dir, "raw_event")
        if (row["time_stamp"] or 0) < cut
    ]
    train_only_dir = write_tables(tmp_path, {"raw_event": train[::-1] + train[::3]})
    assert_same_rows(
        *(
            query(spark, folder).drop(evaluation_column)
            for folder in (train_only_dir, sample_dir)
        )
    )


def test_propensity_scores_every_device_seen_before_cutoff(spark, data_dir):
    events = run_sql_definition(data_dir, "traced_events")
    train_counts = Counter(
        row["device_id"] for row in events if row["time_stamp"] < TRAINING_CUTOFF_EPOCH
    )
    buyers = {
        row["device_id"]
        for row in events
        if row["time_stamp"] >= TRAINING_CUTOFF_EPOCH
        and row["collection"] == "checkout_success"
    }

    scored_df = queries.purchase_propensity(spark, data_dir)

    assert_same_rows(
        scored_df.drop("score"),
        [(device, count, device in buyers) for device, count in train_counts.items()],
    )
    assert all(0 <= row["score"] <= 1 for row in collect_dicts(scored_df))


def test_propensity_meets_minimum_holdout_auc(spark, large_sample_dir):
    assert (
        compute_roc_auc(
            collect_dicts(queries.purchase_propensity(spark, large_sample_dir))
        )
        >= 0.62
    )


def test_recommendations_are_unseen_distinct_and_ordered(spark, data_dir):
    train, _ = split_interactions(data_dir)
    catalogue = set().union(*train.values())
    recs_by_customer = defaultdict(list)
    for row in sorted(
        collect_dicts(queries.product_recommendations(spark, data_dir)),
        key=lambda row: row["position"],
    ):
        recs_by_customer[row["customer_id"]].append(row)

    assert set(recs_by_customer) <= set(train)
    for customer, seen in train.items():
        products, scores = (
            [row[column] for row in recs_by_customer[customer]]
            for column in ("product_id", "score")
        )
        assert [row["position"] for row in recs_by_customer[customer]] == list(
            range(1, min(10, len(catalogue - seen)) + 1)
        )
        assert len(set(products) & (catalogue - seen)) == len(products)
        assert scores == sorted(scores, reverse=True)


def test_recommendations_do_not_depend_on_join_strategy(spark, awkward_dir, request):
    expected = collect_dicts(queries.product_recommendations(spark, awkward_dir))
    request.getfixturevalue("as_if_large")
    assert_same_rows(queries.product_recommendations(spark, awkward_dir), expected)


def test_neighbor_pairs_are_exact_for_long_history(spark, as_if_large):
    interactions_df = spark.range(2_003).selectExpr(
        "id >= 2000 AS customer_id", "id AS product_id", "id DIV 3 AS found_at"
    )
    histories = range(2_000), range(2_000, 2_003)
    expected = [
        (a, b)
        for history in histories
        for a in history
        for b in range(a - 5, a + 6)
        if b != a and b in history
    ]
    assert_same_rows(recommendations.find_neighbor_pairs(interactions_df), expected)


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    train, holdout = split_interactions(large_sample_dir)
    popularity = Counter(product for products in train.values() for product in products)
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [
                    product
                    for product in ranked_products[: 10 + len(seen)]
                    if product not in seen
                ][:10]
            )
        )
        for customer, seen in train.items()
    )
    recommended = collect_dicts(
        queries.product_recommendations(spark, large_sample_dir)
    )
    assert (
        sum(row["product_id"] in holdout[row["customer_id"]] for row in recommended)
        > 1.5 * baseline_hits
    )


def test_every_scored_customer_gets_a_segment(spark, data_dir):
    segments_df = queries.customer_segments(spark, data_dir)
    expected = [
        list(row.values())[:4]
        for row in run_sql_definition(data_dir, "customer_value_scores")
    ]
    assert_same_rows(
        segments_df.filter("segment BETWEEN 0 AND 4").drop("segment"), expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_segments_explain_most_of_the_variance(spark, request, folder):
    rows = collect_dicts(
        queries.customer_segments(spark, request.getfixturevalue(folder))
    )
    features = np.log1p(
        [
            [row["recency_days"], row["checkouts"], max(float(row["revenue_usd"]), 0)]
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row["segment"] for row in rows])

    assert set(labels) == set(range(5))
    inertia = sum(
        (
            (features[labels == label] - features[labels == label].mean(axis=0)) ** 2
        ).sum()
        for label in range(5)
    )
    assert inertia <= 0.45 * (features**2).sum()


def test_forecast_covers_14_days_for_every_known_store(spark, data_dir):
    counts = count_daily_checkouts(data_dir)
    start = queries.FORECAST_START
    expected_keys = {
        (store, start + timedelta(offset))
        for store, day in counts
        if day < start
        for offset in range(14)
    }

    forecast_df = queries.store_order_forecast(spark, data_dir)

    assert_same_rows(
        forecast_df.drop("forecast"), [(*key, counts[key]) for key in expected_keys]
    )
    assert all(
        0 <= row["forecast"] < float("inf") for row in collect_dicts(forecast_df)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    counts = count_daily_checkouts(large_sample_dir)
    start = queries.FORECAST_START
    model_sse = baseline_sse = 0
    for row in collect_dicts(queries.store_order_forecast(spark, large_sample_dir)):
        same_weekday = start + timedelta((row["forecast_date"] - start).days % 7 - 7)
        model_sse += (row["forecast"] - row["actual"]) ** 2
        baseline_sse += (counts[row["store_id"], same_weekday] - row["actual"]) ** 2
    assert model_sse < 0.8 * baseline_sse


def test_robot_detection_classifies_every_device(spark, data_dir):
    event_counts = Counter(
        row["device_id"]
        for row in run_sql_definition(data_dir, "distinct_events")
        if row["device_id"]
    )
    classified_df = queries.robot_traffic_detection(spark, data_dir).filter(
        "is_robot IS NOT NULL"
    )
    assert_same_rows(
        classified_df.select("device_id", "events"), list(event_counts.items())
    )


def test_detects_high_and_low_volume_robots_from_behavior_alone(
    spark, large_sample_dir
):
    (most_active_device, _), *_ = Counter(
        row["device_id"] for row in table_rows(large_sample_dir, "raw_event")
    ).most_common(1)
    # The three devices and their user agent are synthetic.
    robot_events = [
        *(
            make_event(
                f"a{n}",
                time_stamp=NEW_YEAR_EPOCH + n,
                device_id="sweeper",
                store_id=str(n % 35),
            )
            for n in range(200)
        ),
        *(
            make_event(
                f"b{n}",
                "checkout_success",
                NEW_YEAR_EPOCH + 86_400 * n,
                device_id="orderer",
            )
            for n in range(18)
        ),
        *(
            make_event(
                f"c{n}", time_stamp=NEW_YEAR_EPOCH + 3_600 * n, device_id="pinger"
            )
            for n in range(48)
        ),
    ]
    robot_events = make_input_df(
        spark,
        "raw_event",
        [{**row, "user_agent": "Mozilla/5.0 Lookfar/9"} for row in robot_events],
    )

    detected = collect_dicts(
        robots.detect_robots(
            read_events(spark, large_sample_dir).union(robot_events)
        ).filter("is_robot")
    )

    assert {row["device_id"] for row in detected} == {
        most_active_device,
        "sweeper",
        "orderer",
        "pinger",
    }
    assert all(row["reason"] in robots.SIGNALS for row in detected)


def test_model_trained_on_review_labels_generalizes_to_holdout_devices(
    spark, large_sample_dir, empty_dir
):
    scored = collect_dicts(
        queries.watched_device_scores(spark, large_sample_dir).filter(
            "held_out AND label IS NOT NULL"
        )
    )
    assert sum(
        (row["robot_chance"] > 0.5) == (row["label"] == "robot") for row in scored
    ) > 0.85 * len(scored)
    assert queries.watched_device_scores(spark, empty_dir).isEmpty()


def test_kpi_summary_excludes_robot_traffic(spark, sample_dir):
    (robot_id, _), *_ = Counter(
        row["device_id"] for row in table_rows(sample_dir, "raw_event")
    ).most_common(1)
    lines = [
        line
        for line in run_sql_definition(sample_dir, "dollar_sales")
        if line["device_id"] != robot_id
    ]
    revenue, units = (
        sum(line[column] or 0 for line in lines)
        for column in ("sales_amount_usd", "order_qty")
    )
    orders, customers = (
        len({line[column] for line in lines} - {None})
        for column in ("order_id", "customer_id")
    )
    assert_same_rows(
        queries.kpi_summary_without_robots(spark, sample_dir),
        [(revenue, orders, customers, units)],
    )


def test_excludes_robots_detected_by_behavior_or_user_agent(spark):
    # The user agents are synthetic.
    human_events = [
        make_event(f"{d}-{n}", device_id=f"d{d}", user_agent="Abbot 7")
        for d in range(40)
        for n in range(1 + d % 9)
    ]
    scraper_events = [
        make_event(f"s{n}", time_stamp=NEW_YEAR_EPOCH + 900 * n, device_id="scraper")
        for n in range(500)
    ]
    probe_events = [make_event("probe", device_id="probe", user_agent="Examplebot/2.1")]
    events_df = make_input_df(
        spark,
        "raw_event",
        [*human_events, make_event("anonymous"), *scraper_events, *probe_events],
    )

    filtered_df = robots.exclude_robots(events_df, robots.detect_robots(events_df))

    assert_same_rows(
        filtered_df,
        make_input_df(spark, "raw_event", [*human_events, make_event("anonymous")]),
    )
