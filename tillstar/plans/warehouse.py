"""Build, refresh, test and serve the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillstar.governance.views import ADMIN, mask_for_role
from tillstar.operators.lookup import join_lookups
from tillstar.quality.checks import Check, run_checks
from tillstar.quality.star_schema import (
    RATES_FACT_TABLE,
    SALES_FACT_TABLE,
    CHECK_SUITE,
    summarize_fact_tests,
    faulty_sales_lines,
)
from tillstar.session import run_concurrently
from tillstar.sources import schemas
from tillstar.sources.inputs import RawLayer, create_literal_df
from tillstar.sources.rate_lists import RATE_TABLES, read_rates_csv
from tillstar.sources.scratch import materialize
from tillstar.sources.table import Table
from tillstar.warehouse import dimensions, facts, keys, staging
from tillstar.warehouse.customer_history import snapshot_buyers
from tillstar.warehouse.incremental import load_sales, get_sales_table
from tillstar.warehouse.sales import LINE_KEY

log = logging.getLogger(__name__)

MART_TABLES = (
    *(dimension.table for dimension in keys.KEYED_DIMENSIONS),
    "dim_date",
    RATES_FACT_TABLE,
    SALES_FACT_TABLE,
)
SNAPSHOT_TABLE = "customer_snapshot"

# Attributes exposed to the dashboard, by dimension.
DASHBOARD_ATTRIBUTES = {
    "customer": ("customer_id",),
    "product": ("product_id", "product_name"),
    "date": ("full_date",),
    "location": ("country_name", "region_name", "city_name"),
    "device": ("device_id", "screen_resolution"),
    "store": ("store_id", "store_name"),
    "currency": ("currency_code", "currency_name"),
}

# Raw layer extracts written by each build. The staging views read from these, so they stay consistent with
# the stored models and need no access to the raw layer.
_CHECKOUTS, _DAYS, _LOOKUPS, _CRAWLED = (
    f"staged/{name}" for name in ("checkouts", "days", "lookups", "crawled")
)


@dataclass(frozen=True)
class SuiteRun:
    """The stored results of a data test run."""

    results: DataFrame
    failed_tests: int

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not self.failed_tests


class Warehouse:
    """The warehouse models stored under one directory.

    Table writes are atomic and each step is idempotent, so an interrupted build can be safely rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        naming: dimensions.StoreNaming = dimensions.DEFAULT_STORE_NAMING,
    ):
        self.folder = base_dir
        self._spark = spark
        self._naming = naming
        self._keys = keys.SurrogateKeyRegistry(spark, f"{base_dir}/dimension_keys")
        self._tables = {
            SALES_FACT_TABLE: get_sales_table(spark, f"{base_dir}/{SALES_FACT_TABLE}")
        }

    def table(self, name: str) -> Table:
        """Return a model table, an exchange rate table, ``test_results``, ``test_history`` or ``dashboard_sales``."""
        if name not in self._tables:
            self._tables[name] = Table(self._spark, f"{self.folder}/{name}")
        return self._tables[name]

    def build(
        self,
        events: DataFrame,
        ip_locations: DataFrame,
        products: DataFrame,
        flat_rates_path: str,
        monthly_rates_path: str,
        lookback: timedelta = timedelta(),
        rebuild: bool = False,
        run: int | None = None,
    ) -> SuiteRun:
        """Run all steps in dependency order: exchange rates, star schema, staging views, snapshot, tests.

        Returns the test suite and sales fact test results, which every build appends to ``test_history``.
        Test failures do not stop the build. Runs are numbered from 1, and an interrupted run reuses its
        number. A scheduler may pass the number as ``run``; repeating a completed run then changes no data.
        """
        history = self.table("test_history")
        last_completed_run = history.progress().get("run", 0)
        run = run or last_completed_run + 1
        if run > last_completed_run:
            rate_paths = zip(RATE_TABLES, (flat_rates_path, monthly_rates_path))
            inputs = {
                name: read_rates_csv(self._spark, path, schemas.SCHEMAS_BY_TABLE[name])
                for name, path in rate_paths
            }
            inputs |= {_LOOKUPS: ip_locations, _CRAWLED: products}
            _, rates, *lookups = run_concurrently(
                self._spark, [partial(self._store, *item) for item in inputs.items()]
            )
            self.build_star_schema(
                RawLayer(events, *lookups, rates), lookback, rebuild, run
            )
            checkouts = self.table(_CHECKOUTS).read()
            now = datetime.now(timezone.utc)
            update_snapshot = partial(
                snapshot_buyers, self.table(SNAPSHOT_TABLE), checkouts, now
            )
            _, suite_run, fact_results = run_concurrently(
                self._spark,
                [update_snapshot, self.run_tests, partial(self._test_fact, run)],
            )
            history.append(
                suite_run.results.union(fact_results).selectExpr(f"{run} AS run", "*"),
                run=run,
            )
        self.register_views(ADMIN)
        results = history.read().filter(col("run") == run).drop("run")
        return SuiteRun(results, results.filter("NOT passed").count())

    def build_star_schema(
        self,
        raw: RawLayer,
        lookback: timedelta = timedelta(),
        rebuild: bool = False,
        run: int | None = None,
    ) -> None:
        """Overwrite the dimensions and the exchange rate fact, and incrementally load the sales fact.

        Surrogate keys are stable across builds, even when ``rebuild`` reloads all sales. Events are read in
        six column-pruned scans, and keys and facts are derived from their outputs. Once new dimension members
        have keys, the nine tables are independent and are written concurrently.
        """
        sales_table = self.table(SALES_FACT_TABLE)
        run = run or sales_table.progress().get("run", 0) + 1
        members = self._gather_members(raw)
        self._keys.register(keys.build_member_ids(members), run)

        def write_sales() -> None:
            checkouts = self.table(_CHECKOUTS).read()
            load_sales(
                sales_table,
                checkouts,
                raw.ip_locations,
                raw.monthly_rates,
                self._keys,
                run,
                lookback,
                rebuild,
            )

        def write_rates() -> None:
            rates = facts.build_exchange_rate_fact(
                raw.monthly_rates, self._keys.keys_of(keys.CURRENCY, "currency_code")
            )
            self.table(RATES_FACT_TABLE).replace(
                facts.add_audit_columns(rates, facts.RATES_SOURCE)
            )

        def write_dates() -> None:
            dates = dimensions.build_date_dimension(
                self.table(_DAYS).read(), raw.monthly_rates
            )
            self.table("dim_date").replace(
                facts.add_audit_columns(dates, facts.DATES_SOURCE)
            )

        def write_dimension(dimension: keys.Dimension) -> None:
            dimension_df = self._keys.keyed_members(dimension, members[dimension])
            self.table(dimension.table).replace(
                facts.add_audit_columns(dimension_df, dimension.record_source)
            )

        dimension_writers = [
            partial(write_dimension, dimension) for dimension in members
        ]
        run_concurrently(
            self._spark, [write_sales, write_rates, write_dates, *dimension_writers]
        )

    def run_tests(self, suite: Sequence[Check] = CHECK_SUITE) -> SuiteRun:
        """Run the test suite against the stored models and write the results to ``test_results``."""
        observation = Observation()
        results = run_checks(self.models(), suite).observe(
            observation, expr("count_if(NOT passed) AS failed")
        )
        suite_run = SuiteRun(
            self._store("test_results", results), observation.get["failed"]
        )
        if not suite_run.passed:
            log.error("%d of %d data tests failed", suite_run.failed_tests, len(suite))
        return suite_run

    def faulty_lines(self, run: int) -> Table:
        """Return the table of sales lines that failed the sales fact test in the given run."""
        return self.table(f"faulty_sales_lines/{run}")

    def models(self, names: Sequence[str] = MART_TABLES) -> dict[str, DataFrame]:
        """Read stored models by name, defaulting to the seven dimensions and two facts."""
        return {name: self.table(name).read() for name in names}

    def layers(self) -> dict[str, dict[str, DataFrame]]:
        """Return all models from the latest build, keyed by layer and name."""
        staged = self.models([_CHECKOUTS, _DAYS, _LOOKUPS, _CRAWLED, "exchange_rate"])
        views = {
            "stg_checkout_success": staging.stage_checkouts(staged[_CHECKOUTS]),
            "stg_cart_product": staging.stage_cart_lines(staged[_CHECKOUTS]),
            "stg_ip_location": staging.stage_ip_locations(staged[_LOOKUPS]),
            "stg_product": staging.stage_products(staged[_CRAWLED]),
            "stg_exchange_rate": staged["exchange_rate"],
            "raw_row_count": staged[_DAYS].selectExpr(
                "coalesce(sum(events), 0) AS total_rows"
            ),
        }
        return {
            "staging": views,
            "mart": self.models(),
            "snapshots": self.models([SNAPSHOT_TABLE]),
        }

    def register_views(self, role: str) -> list[str]:
        """Register every model as a temporary view, masked for ``role``, and return the view names."""
        models = {
            name: model
            for layer in self.layers().values()
            for name, model in layer.items()
        }
        for name, model in models.items():
            mask_for_role(model, role).createOrReplaceTempView(name)
        return list(models)

    def row_counts(self) -> DataFrame:
        """Count the rows of all models in one aggregation. Zero-weight placeholders keep empty models in the result."""
        layers = self.layers()
        placeholders = [
            (name, layer, 0) for layer, models in layers.items() for name in models
        ]
        model_dfs = (
            layers[layer][name].selectExpr(f"'{name}'", f"'{layer}'", "1")
            for name, layer, _ in placeholders
        )
        placeholder_df = create_literal_df(
            self._spark, placeholders, "model string, layer string, weight int"
        )
        weighted_df = reduce(DataFrame.union, model_dfs, placeholder_df)
        return weighted_df.groupBy("model", "layer").agg(
            F.sum("weight").alias("row_count")
        )

    def sales(self) -> DataFrame:
        """Return the sales fact with the customer, store and location natural keys that the reports expect."""
        natural_keys = {
            dimension.name: dimension.id_columns
            for dimension in (keys.CUSTOMER, keys.STORE, keys.LOCATION)
        }
        return self.with_attributes(self.table(SALES_FACT_TABLE).read(), natural_keys)

    def publish_dashboard_sales(self) -> DataFrame:
        """Overwrite ``dashboard_sales`` with the sales lines denormalized across all dimensions."""
        wide_df = self.with_attributes(
            self.table(SALES_FACT_TABLE).read().drop("product_id", "currency_code"),
            DASHBOARD_ATTRIBUTES,
        )
        attribute_cols = (
            column for columns in DASHBOARD_ATTRIBUTES.values() for column in columns
        )
        wide_df = wide_df.select(
            *LINE_KEY, "order_id", *attribute_cols, "order_qty", "sales_amount_usd"
        )
        return self._store("dashboard_sales", wide_df)

    def with_attributes(
        self,
        df: DataFrame,
        attributes: Mapping[str, Sequence[str]],
        spread_by: str = "event_id",
    ) -> DataFrame:
        """Left-join dimension attributes to ``df`` on its surrogate keys. A null key yields null attributes."""
        lookups = [
            (
                self.table(f"dim_{name}").read().select(f"{name}_key", *columns),
                [f"{name}_key"],
            )
            for name, columns in attributes.items()
        ]
        return join_lookups(df, *lookups, spread_by=spread_by)

    def _gather_members(self, raw: RawLayer) -> dict[keys.Dimension, DataFrame]:
        """Materialize each dimension's members concurrently, also staging the checkouts and daily event counts."""

        def build_currencies() -> DataFrame:
            return dimensions.build_currency_dimension(
                self._store(_CHECKOUTS, staging.select_raw_checkouts(raw.events)),
                raw.monthly_rates,
            )

        def write_daily_counts() -> None:
            self.table(_DAYS).replace(dimensions.count_events_per_day(raw.events))

        builders = {
            keys.CUSTOMER: partial(dimensions.customers, raw.events),
            keys.PRODUCT: partial(dimensions.products, raw.events, raw.products),
            keys.LOCATION: partial(dimensions.locations, raw.ip_locations),
            keys.DEVICE: partial(dimensions.devices, raw.events),
            keys.STORE: partial(dimensions.stores, raw.events, self._naming),
            keys.CURRENCY: build_currencies,
        }

        def materialize_members(dimension: keys.Dimension) -> DataFrame:
            return materialize(builders[dimension](), dimension.table)

        return dict(
            zip(
                builders,
                run_concurrently(
                    self._spark,
                    [
                        *(
                            partial(materialize_members, dimension)
                            for dimension in builders
                        ),
                        write_daily_counts,
                    ],
                ),
            )
        )

    def _test_fact(self, run: int) -> DataFrame:
        return summarize_fact_tests(
            self.faulty_lines(run)
            .replace(faulty_sales_lines(self.table(SALES_FACT_TABLE).read()))
            .read()
        )

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return self.table(name).replace(df).read()
