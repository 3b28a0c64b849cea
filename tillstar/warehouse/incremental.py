"""Incremental loading of the sales fact table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_list, expr, sort_array, struct

from tillstar.operators.lookup import join_lookups
from tillstar.operators.sizing import with_join_hint
from tillstar.sources.table import Table
from tillstar.warehouse.facts import SALES_SOURCE, sales_fact, add_audit_columns
from tillstar.warehouse.keys import SurrogateKeyRegistry, extract_all_member_ids
from tillstar.warehouse.sales import LINE_KEY, build_usd_columns, sales_lines

# 1900-01-01 00:00:00 UTC in epoch seconds. Used when the table has no rows with an order timestamp.
INITIAL_WATERMARK = -2_208_988_800


@dataclass(frozen=True)
class ScheduledRun:
    """A scheduled run. Exports before ``until`` are visible to it, and those on or after ``since`` are new."""

    number: int
    at: datetime
    since: date | None
    until: date | None

    def visible(self, events: DataFrame) -> DataFrame:
        """Return the events exported before this run started."""
        return (
            events.filter(f"export_date < DATE'{self.until}'") if self.until else events
        )

    def new(self, events: DataFrame) -> DataFrame:
        """Return the events exported between the previous run and this one."""
        return self.visible(
            events.filter(f"export_date >= DATE'{self.since}'")
            if self.since
            else events
        )


def build_run_schedule(run_days: Sequence[date]) -> list[ScheduledRun]:
    """Schedule a run at midnight UTC on each of the ascending ``run_days``. The last run has no export cutoff."""
    bounds = [None, *run_days[:-1], None]
    return [
        ScheduledRun(
            number,
            datetime.combine(day, time(), timezone.utc),
            bounds[number - 1],
            bounds[number],
        )
        for number, day in enumerate(run_days, start=1)
    ]


def get_sales_table(spark: SparkSession, path: str) -> Table:
    """Return the sales fact table, partitioned by month so that date-range reports can prune partitions."""
    return Table(spark, path, partition_by="order_month")


def load_sales(
    target: Table,
    events: DataFrame,
    ip_locations: DataFrame,
    monthly_rates: DataFrame,
    registry: SurrogateKeyRegistry,
    run: int,
    lookback: timedelta = timedelta(),
    full_refresh: bool = False,
) -> None:
    """Incrementally load the sales fact table, recording the first and last run that wrote each line.

    A missing table is built in full. Otherwise only orders strictly after the watermark (the latest stored
    order time) minus ``lookback`` are read, and this filter is pushed down to the event scan. Orders that
    arrive outside the lookback window or have no timestamp are skipped until the next ``full_refresh``.
    """

    def build_fact_rows(source_events: DataFrame) -> DataFrame:
        fact = sales_fact(
            sales_lines(source_events), ip_locations, monthly_rates, registry
        )
        return add_audit_columns(
            fact.selectExpr("*", f"{run} AS first_run", f"{run} AS last_run"),
            SALES_SOURCE,
        )

    if full_refresh or not target.exists():
        target.replace(target.balanced(build_fact_rows(events)), run=run)
        return
    existing = target.read()
    watermark = existing.selectExpr(
        f"coalesce(unix_seconds(max(order_datetime_utc)), {INITIAL_WATERMARK})"
    ).first()[0]
    cutoff = watermark - int(lookback.total_seconds())
    updates = build_fact_rows(events.filter(f"time_stamp > {cutoff}"))
    if lookback:
        lookback_rows = existing.filter(
            f"order_datetime_utc > timestamp_seconds({cutoff})"
        )
        updates = (
            updates.join(
                with_join_hint(
                    lookback_rows.selectExpr(*LINE_KEY, "first_run AS _inserted_by")
                ),
                list(LINE_KEY),
                "left",
            )
            .withColumn("first_run", coalesce("_inserted_by", "first_run"))
            .drop("_inserted_by")
        )
    target.upsert(
        target.balanced(updates), LINE_KEY, dated_by="order_datetime_utc", run=run
    )


def replay_sales_loads(
    events: DataFrame,
    ip_locations: DataFrame,
    monthly_rates: DataFrame,
    output_dir: str,
    runs: Sequence[ScheduledRun],
    lookback: timedelta = timedelta(),
) -> Table:
    """Replay ``runs`` into a standalone sales fact table, with the same surrogate keys as a full warehouse."""
    registry = SurrogateKeyRegistry(events.sparkSession, f"{output_dir}/dimension_keys")
    target = get_sales_table(
        events.sparkSession, f"{output_dir}/fact_sales_order_detail"
    )
    for run in runs:
        registry.register(
            extract_all_member_ids(run.new(events), ip_locations, monthly_rates),
            run.number,
        )
        load_sales(
            target,
            run.visible(events),
            ip_locations,
            monthly_rates,
            registry,
            run.number,
            lookback,
        )
    return target


def backfill_rates(
    target: Table, monthly_rates: DataFrame, flat_rates: DataFrame
) -> None:
    """Backfill missing exchange rates with the currency's latest prior monthly rate, falling back to its flat rate.

    ``rate_source`` records which was used. Only lines that receive a rate are upserted.
    """
    lines_without_rate = target.read().filter("exchange_rate_to_usd IS NULL")
    rates_desc = sort_array(
        collect_list(struct("rate_month", "exchange_rate_to_usd")), asc=False
    )
    monthly_lookup = monthly_rates.groupBy("currency_code").agg(
        rates_desc.alias("_months")
    )
    flat_lookup = flat_rates.selectExpr(
        "currency_code", "exchange_rate_to_usd AS _flat"
    )
    prior_rate_expr = "get(filter(_months, month -> month.rate_month <= order_date), 0).exchange_rate_to_usd"
    backfilled = (
        join_lookups(
            lines_without_rate,
            (monthly_lookup, ["currency_code"]),
            (flat_lookup, ["currency_code"]),
            spread_by="event_id",
        )
        .withColumn("_earlier", expr(prior_rate_expr))
        .withColumns(
            {
                "exchange_rate_to_usd": coalesce("_earlier", "_flat"),
                "rate_source": expr("if(_earlier IS NULL, 'flat', 'earlier_month')"),
            }
        )
        .filter("exchange_rate_to_usd IS NOT NULL")
        .withColumns(build_usd_columns())
    )
    target.upsert(
        backfilled.selectExpr(*lines_without_rate.columns),
        LINE_KEY,
        dated_by="order_datetime_utc",
    )
