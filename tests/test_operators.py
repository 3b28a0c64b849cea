"""Compare distributed operators with brute-force implementations on random input with a hot key."""

import random
from collections import Counter
from datetime import datetime, timezone
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import assert_same_rows
from tillstar.operators.as_of import join_as_of
from tillstar.operators.co_occurrence import find_frequent_pairs
from tillstar.operators.graphs import connected_components
from tillstar.operators.history import apply_snapshot, build_change_history
from tillstar.operators.lookup import join_lookups
from tillstar.operators.numbering import number_rows, number_series
from tillstar.operators.range_join import join_ranges
from tillstar.sources.inputs import create_literal_df
from tillstar.sources.table import Table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def draw():
    return random.Random(3)


def test_rows_are_numbered_in_code_point_order_with_null_first(spark, draw):
    ids = sorted(
        {
            "",
            "\N{FULLWIDTH TILDE}",
            "\N{RING}",
            *(str(draw.randrange(10**6)) for _ in range(3_000)),
        }
    )
    df = create_literal_df(
        spark, [(value,) for value in [*draw.sample(ids, len(ids)), None]], "id string"
    )
    assert_same_rows(
        number_rows(df, ["id"], "key"), list(enumerate([None, *ids], start=1))
    )


def test_series_numbering_resumes_from_offsets(spark):
    df = spark.range(300).selectExpr("if(id < 200, 'a', 'b') AS series", "id")
    numbered_df, last_numbers = number_series(
        df, "series", ["id"], "key", after={"b": 10, "c": 5}
    )

    assert last_numbers == {"a": 200, "b": 110, "c": 5}
    assert_same_rows(
        numbered_df,
        [(n + 1, "a", n) if n < 200 else (n - 189, "b", n) for n in range(300)],
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_salts_hot_key_and_preserves_all_rows(spark, hot_key):
    skewed_df = spark.range(30_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")

    joined_df = join_lookups(skewed_df, (lookup_df, ["key"]), spread_by="id")

    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 30_000 / 4
    )


def test_range_join_matches_ranges_of_any_width(spark, draw):
    bounds = sorted(
        {0, 2**32, *(draw.randrange(2 ** draw.randrange(1, 33)) for _ in range(400))}
    )
    ranges = [
        (start, end - 1, start)
        for start, end in zip(bounds, bounds[1:])
        if draw.random() < 0.8
    ]
    points = {
        point
        for bound in bounds
        for point in (bound - 1, bound, bound + draw.randrange(bound + 1))
        if 0 <= point < 2**32
    }

    joined_df = join_ranges(
        create_literal_df(
            spark, [(point,) for point in [*points, None]], "point bigint"
        ),
        "point",
        create_literal_df(spark, ranges, "low bigint, high bigint, name bigint"),
        "low",
        "high",
        "name",
    )

    expected = [
        (
            point,
            next((name for low, high, name in ranges if low <= point <= high), None),
        )
        for point in points
    ]
    assert_same_rows(joined_df, [*expected, (None, None)])


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_candidate_across_hour_boundaries(
    spark, draw, forward
):
    def make_random_rows(size):
        times = [
            None,
            *(
                hour * 3_600 + second
                for hour in range(-20, 60)
                for second in (-1, 0, 1)
            ),
        ]
        return [
            (draw.choice(["hot", "hot", "a", "b", None]), draw.choice(times), row_id)
            for row_id in range(size)
        ]

    def find_nearest(key, time):
        if key is None or time is None:
            return None
        key_matches = [
            (ts, row_id)
            for candidate_key, ts, row_id in candidates
            if candidate_key == key and ts is not None
        ]
        if forward:
            return min(
                (match for match in key_matches if match[0] >= time), default=None
            )
        return max((match for match in key_matches if match[0] <= time), default=None)

    rows = make_random_rows(500)
    candidates = make_random_rows(150)
    input_dfs = (
        create_literal_df(spark, side, "key string, time bigint, number int")
        for side in (rows, candidates)
    )
    joined_df = join_as_of(*input_dfs, ["key"], "time", "match", forward)
    assert_same_rows(
        joined_df,
        [(key, time, row_id, find_nearest(key, time)) for key, time, row_id in rows],
    )


def test_change_history_merges_consecutive_equal_values_across_days(spark, draw):
    observations = {
        (draw.choice("hhhab"), draw.randrange(-20, 200) * 21_600): draw.choice("xxxy")
        for _ in range(400)
    }
    expected = []
    for key in "hab":
        timeline = sorted(
            (time, value)
            for (row_key, time), value in observations.items()
            if row_key == key
        )
        starts = [next(run) for _, run in groupby(timeline, key=lambda point: point[1])]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, value, n, time, end)
            for n, ((time, value), end) in enumerate(zip(starts, ends), start=1)
        ]

    df = create_literal_df(
        spark,
        [(*point, value) for point, value in observations.items()],
        "key string, time bigint, value string",
    )
    assert_same_rows(build_change_history(df, "key", "time", "value"), expected)


def test_scd2_snapshot_closes_only_changed_versions(spark, tmp_path):
    history = Table(spark, str(tmp_path))
    january, february = (
        datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 2)
    )
    jan_rows = [
        ("same", "x"),
        ("changed", "x"),
        ("cleared", "x"),
        ("gone", "x"),
        ("never", None),
    ]
    feb_rows = [
        ("same", "x"),
        ("changed", "y"),
        ("cleared", None),
        ("new", None),
        ("never", None),
    ]
    for rows, snapshot_time in (
        (jan_rows, january),
        (feb_rows, february),
        (feb_rows, february),
        (jan_rows, january),
    ):
        apply_snapshot(
            history,
            create_literal_df(spark, rows, "id string, value string"),
            "id",
            ["value"],
            snapshot_time,
        )

    assert_same_rows(
        history.read().select("id", "value", "valid_from", "valid_to"),
        [
            *(
                (
                    key,
                    value,
                    january,
                    february if key in ("changed", "cleared") else None,
                )
                for key, value in jan_rows
            ),
            *((key, value, february, None) for key, value in feb_rows[1:4]),
        ],
    )
    assert history.read().select("version_id").distinct().count() == 8


def test_connected_components_of_long_chains_stars_and_random_graphs(spark, draw):
    shuffled_nodes = draw.sample(range(200, 400), 200)
    edges = [(node, node + 1) for node in range(199)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(700, node) for node in range(400, 700)] + [
        tuple(draw.sample(range(800, 1_100), 2)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    roots_df = connected_components(
        create_literal_df(spark, [*edges, (5, 5), (1, 0)], "a int, b int")
    )
    assert_same_rows(
        roots_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_frequent_pairs_match_brute_force_enumeration(spark, draw):
    baskets = [
        sorted({0, *draw.sample(range(600), size)})
        for size in [300, 300, 280, 40] + [1, 2, 3] * 100
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)

    pairs_df = find_frequent_pairs(
        create_literal_df(
            spark, enumerate([*baskets, [], None]), "basket int, items array<int>"
        )
    )

    assert_same_rows(
        pairs_df,
        [
            (
                a,
                b,
                count,
                item_counts[a],
                item_counts[b],
                count * len(baskets) / (item_counts[a] * item_counts[b]),
            )
            for (a, b), count in pair_counts.items()
            if count >= 2
        ],
    )


def test_large_basket_is_counted_without_enumerating_its_pairs(spark):
    baskets_df = create_literal_df(
        spark, [(1, list(range(200_000))), (2, [5, 9])], "basket int, items array<int>"
    )
    assert_same_rows(find_frequent_pairs(baskets_df), [(5, 9, 2, 2, 2, 1.0)])
