"""Dense surrogate keys for dimension members.

Renumbering a dimension shifts its keys whenever a new ID sorts before an existing one, leaving stored
fact rows pointing at the wrong member. The registry assigns each key once and persists it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, create_map, explode, expr, lit, transform

from tillstar.events import CHECKOUT
from tillstar.functions.currency import currency_code
from tillstar.operators.lookup import join_lookups
from tillstar.operators.numbering import number_rows, number_series
from tillstar.operators.sizing import with_join_hint
from tillstar.sources.table import Table
from tillstar.warehouse.dimensions import (
    PRODUCT_IDS_EXPR,
    LOCATION_COLUMNS,
    normalize_ip_locations,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are identified and ordered by the natural key ``id_columns``."""

    name: str
    id_columns: tuple[str, ...]
    record_source: str

    @property
    def table(self) -> str:
        """The name of the dimension's table."""
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    @property
    def member_id(self) -> str:
        """A SQL expression that encodes the natural key as a single string, preserving its sort order.

        In a composite key, null is treated as an empty string. Columns are separated by two NULs, which
        sort before any content because a NUL within a value is escaped by appending U+0001.
        """
        if len(self.id_columns) == 1:
            return self.id_columns[0]
        escaped_columns = (
            f"replace(coalesce({column}, ''), chr(0), chr(0) || chr(1))"
            for column in self.id_columns
        )
        return f"concat_ws(chr(0) || chr(0), {', '.join(escaped_columns)})"

    def numbered(self, members: DataFrame) -> DataFrame:
        """Assign surrogate keys 1 to N in natural key order, ignoring keys from earlier builds."""
        return number_rows(members, self.id_columns, self.key)


CUSTOMER = Dimension("customer", ("customer_id",), "raw_event")
PRODUCT = Dimension("product", ("product_id",), "raw_event, raw_product")
LOCATION = Dimension("location", LOCATION_COLUMNS, "raw_ip_location")
DEVICE = Dimension("device", ("device_id",), "raw_event")
STORE = Dimension("store", ("store_id",), "raw_event")
CURRENCY = Dimension("currency", ("currency_code",), "raw_event, exchange_rate_monthly")

KEYED_DIMENSIONS = (CUSTOMER, PRODUCT, LOCATION, DEVICE, STORE, CURRENCY)


def build_member_ids(sources: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Build (``dimension``, ``member_id``) rows from DataFrames containing their dimension's natural key."""
    member_id_dfs = (
        df.selectExpr(
            f"'{dimension.name}' AS dimension", f"{dimension.member_id} AS member_id"
        )
        for dimension, df in sources.items()
    )
    return reduce(DataFrame.union, member_id_dfs)


def extract_all_member_ids(
    events: DataFrame, ip_locations: DataFrame, monthly_rates: DataFrame
) -> DataFrame:
    """Extract (``dimension``, ``member_id``) rows for all six keyed dimensions, scanning the events once."""
    currency_labels = expr(
        f"if(collection = '{CHECKOUT}', array_distinct(cart_products.currency), NULL)"
    )
    ids_by_dimension = {
        CUSTOMER: array("user_id_db"),
        PRODUCT: expr(PRODUCT_IDS_EXPR),
        DEVICE: array("device_id"),
        STORE: array("store_id"),
        CURRENCY: transform(currency_labels, lambda label: currency_code(label)),
    }
    map_args = (
        column
        for dimension, ids in ids_by_dimension.items()
        for column in (lit(dimension.name), ids)
    )
    id_arrays = events.select(explode(create_map(*map_args)).alias("dimension", "ids"))
    lookup_ids = build_member_ids(
        {LOCATION: normalize_ip_locations(ip_locations), CURRENCY: monthly_rates}
    )
    return id_arrays.selectExpr("dimension", "explode(ids) AS member_id").union(
        lookup_ids
    )


class SurrogateKeyRegistry:
    """Stores the assigned surrogate keys of all dimensions in one append-only table."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by="dimension")

    def register(self, member_ids: DataFrame, run: int = 1) -> None:
        """Assign each dimension's next surrogate keys to unregistered ``member_ids``, in natural key order.

        All dimensions share one shuffle, one sort and one commit. The new keys and the key counters
        are committed atomically, so an interrupted run cannot cause a key to be assigned twice.
        """
        members = member_ids.filter("member_id IS NOT NULL").distinct()
        if self._table.exists():
            # Use a left join and filter, because Spark would repeat an anti join for each branch of the input union.
            joined = members.join(
                with_join_hint(self._table.read()), ["dimension", "member_id"], "left"
            )
            members = joined.filter("member_key IS NULL").select(
                "dimension", "member_id"
            )
        last_keys = self._table.progress().get("last_keys")
        numbered = number_series(
            members, "dimension", ["member_id"], "member_key", last_keys
        )
        entries = numbered.rows.selectExpr(
            "member_id", "member_key", f"{run} AS first_run", "dimension"
        )
        self._table.append(entries, last_keys=numbered.last)

    def entries(self, dimension: Dimension) -> DataFrame:
        """Return the ``member_id``, ``member_key`` and ``first_run`` of each member of a dimension."""
        return self._table.read_partition(dimension.name)

    def keys_of(self, dimension: Dimension, id_column: str) -> DataFrame:
        """Return a lookup table from ``id_column`` to the dimension's surrogate key."""
        return self.entries(dimension).selectExpr(
            f"member_id AS {id_column}", f"member_key AS {dimension.key}"
        )

    def keyed_members(self, dimension: Dimension, members: DataFrame) -> DataFrame:
        """Add the dimension's surrogate key as the first column of ``members``."""
        joined = members.join(
            with_join_hint(self.keys_of(dimension, "_id")),
            expr(f"_id = {dimension.member_id}"),
            "left",
        )
        return joined.selectExpr(dimension.key, *members.columns)

    def keyed_lines(self, lines: DataFrame) -> DataFrame:
        """Join each dimension's surrogate key to sales lines, handling skew from guests, bots and bestsellers."""
        join_keys = {f"_{dimension.name}": dimension for dimension in KEYED_DIMENSIONS}
        lines_with_ids = lines.selectExpr(
            "*",
            *(
                f"{dimension.member_id} AS {column}"
                for column, dimension in join_keys.items()
            ),
        )
        lookups = [
            (self.keys_of(dimension, column), [column])
            for column, dimension in join_keys.items()
        ]
        return join_lookups(lines_with_ids, *lookups, spread_by="event_id").drop(
            *join_keys
        )
