"""Track cart conversion and abandonment incrementally from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.events import (
    ADD_TO_CART,
    CHECKOUT,
    HAS_DEVICE_AND_TIMESTAMP,
    filter_by_type,
)
from tillstar.functions.times import DAY, time_bucket
from tillstar.operators.as_of import join_as_of
from tillstar.sources.table import Table
from tillstar.streaming.runner import (
    append_new_events,
    run_foreach_batch,
    build_device_filter,
)

CONVERSION_WINDOW = DAY

_MATCH_KEY = ["device_id", "product_id", "slot"]


def keep_cart_outcomes(
    events: DataFrame,
    target: Table,
    every: str | None = None,
    window: int = CONVERSION_WINDOW,
) -> Table:
    """Match each cart addition to its device's first checkout of that product within ``window`` seconds.

    An addition is marked as abandoned until it is matched; the two events may arrive in either order.
    Each micro-batch recomputes only the additions that it can affect and leaves other devices' rows unchanged.
    """
    signals = Table(target.spark, f"{target.path}/signals")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_df = _explode_product_signals(
            append_new_events(signals, batch.distinct(), batch_id, "device_id"), window
        )
        additions = new_df.filter("NOT is_checkout")
        purchases = new_df.filter("is_checkout")
        if target.exists():
            additions, purchases = _find_affected_signals(
                signals.read(build_device_filter(new_df)), new_df, window
            )
        target.upsert(
            _outcomes(additions, purchases, window),
            ["event_id"],
            dated_by="added_at",
            batch=batch_id,
        )

    is_checkout = f"collection = '{CHECKOUT}'"
    stream = filter_by_type(
        events.filter(HAS_DEVICE_AND_TIMESTAMP), ADD_TO_CART, CHECKOUT
    ).selectExpr(
        "event_id",
        "export_date",
        "device_id",
        "time_stamp",
        f"{is_checkout} AS is_checkout",
        f"if({is_checkout}, array_distinct(cart_products.product_id), array(product_id)) AS product_ids",
    )
    return run_foreach_batch(target, stream, process_batch, every)


def _explode_product_signals(signals: DataFrame, window: int) -> DataFrame:
    products = signals.selectExpr(
        "* EXCEPT (product_ids)", "explode(product_ids) AS product_id"
    )
    return products.filter("product_id <> ''").withColumn(
        "slot", time_bucket("time_stamp", window)
    )


def _find_affected_signals(
    signals: DataFrame, new_df: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cart additions that new signals may affect, and their candidate purchases.

    Timestamps are bucketed into slots of ``window`` seconds, so a purchase can only match additions in
    the same slot or the previous one.
    """
    min_slot, max_slot = new_df.selectExpr(
        "coalesce(min(slot), 0)", "coalesce(max(slot), 0)"
    ).first()
    in_range = signals.filter(
        f"time_stamp >= {(min_slot - 1) * window} AND time_stamp < {(max_slot + 2) * window}"
    )
    candidates = _explode_product_signals(in_range, window)
    addition_keys = new_df.selectExpr(
        *_MATCH_KEY[:2], "explode(sequence(slot - int(is_checkout), slot)) AS slot"
    ).distinct()
    purchase_keys = addition_keys.selectExpr(
        *_MATCH_KEY[:2], "explode(array(slot, slot + 1)) AS slot"
    )
    return (
        candidates.filter("NOT is_checkout").join(
            addition_keys, _MATCH_KEY, "left_semi"
        ),
        candidates.filter("is_checkout").join(purchase_keys, _MATCH_KEY, "left_semi"),
    )


def _outcomes(additions: DataFrame, purchases: DataFrame, window: int) -> DataFrame:
    columns = ("device_id", "product_id", "time_stamp", "event_id")
    matched = join_as_of(
        additions.select(*columns),
        purchases.select(*columns),
        columns[:2],
        "time_stamp",
        "purchase",
        forward=True,
    )
    elapsed_sql = "purchase.time_stamp - time_stamp"
    return matched.selectExpr(
        "event_id",
        "device_id",
        "product_id",
        f"if({elapsed_sql} <= {window}, purchase.event_id, NULL) AS checkout_event_id",
        f"if({elapsed_sql} <= {window}, {elapsed_sql}, NULL) AS seconds_to_checkout",
        f"({elapsed_sql} <= {window}) IS NOT TRUE AS abandoned",
        "timestamp_seconds(time_stamp) AS added_at",
    )
