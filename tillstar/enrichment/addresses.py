"""Visitor IP geolocation. Addresses are deduplicated, so each is looked up only once."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, struct

from tillstar.functions.network import ipv4_to_number
from tillstar.operators.range_join import join_ranges
from tillstar.sources.table import Table
from tillstar.warehouse.sales import deduplicate_ip_locations

log = logging.getLogger(__name__)

_LOCATION_COLUMNS = ("country_code", "country_name", "region", "city")


def export_addresses(events: DataFrame, target: Table) -> dict[str, int]:
    """Write the distinct non-empty IP addresses, globally sorted ascending in file name order.

    Returns the number of event rows scanned and addresses exported.
    """
    observation = Observation()
    metrics = expr("coalesce(sum(count), 0) AS rows_scanned"), expr(
        "count_if(ip <> '') AS addresses"
    )
    target.replace(
        events.groupBy("ip")
        .count()
        .orderBy("ip")
        .observe(observation, *metrics)
        .filter("ip <> ''")
        .select("ip")
    )
    log.info("exported addresses: %s", observation.get)
    return observation.get


def locate(addresses: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Geolocate each distinct non-empty ``ip``. On failure, ``error`` is ``invalid_address`` or ``not_found``."""
    distinct_ips = (
        addresses.select("ip")
        .filter("ip <> ''")
        .distinct()
        .withColumn("number", ipv4_to_number("ip"))
    )
    location_ranges = ip_ranges.withColumn(
        "place", struct("range_id", *_LOCATION_COLUMNS)
    )
    return join_ranges(
        distinct_ips, "number", location_ranges, "start_num", "end_num", "place"
    ).selectExpr(
        "ip",
        *(f"place.{column}" for column in _LOCATION_COLUMNS),
        "CASE WHEN number IS NULL THEN 'invalid_address' WHEN place IS NULL THEN 'not_found' END AS error",
    )


def get_location_tables(spark: SparkSession, folder: str) -> tuple[Table, Table]:
    """Return the geolocation output tables: all results as JSON Lines and successful lookups as CSV."""
    return Table(spark, f"{folder}/all", "json"), Table(
        spark, f"{folder}/located", "csv"
    )


def write_locations(
    addresses: DataFrame,
    ip_ranges: DataFrame,
    results_table: Table,
    located_table: Table,
) -> dict[str, int]:
    """Write all lookups to ``results_table`` and successes to ``located_table``; return success and error counts."""
    observation = Observation()
    metrics = expr("count_if(error IS NULL) AS located"), expr("count(error) AS errors")
    results_table.replace(locate(addresses, ip_ranges).observe(observation, *metrics))
    located_table.replace(results_table.read().filter("error IS NULL").drop("error"))
    log.info("looked up addresses: %s", observation.get)
    return observation.get


def find_location_changes(ip_locations: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Return stored IPs whose location differs in ``ip_ranges``, with the coarsest changed level in ``change``.

    This previews how a new version of the IP ranges would affect reports before it is loaded. An address
    that has a stored location but no longer resolves is labeled ``lost``.
    """
    new_columns = (
        f"nullif({column}, '') AS new_{column}" for column in _LOCATION_COLUMNS
    )
    new_locations = (
        locate(ip_locations, ip_ranges)
        .filter("error IS NULL")
        .selectExpr("ip AS ip_address", "ip", *new_columns)
    )
    change_level = """CASE WHEN NOT (country_code <=> new_country_code AND country_name <=> new_country_name) THEN 'country'
                     WHEN NOT region_name <=> new_region THEN 'region'
                     WHEN NOT city_name <=> new_city THEN 'city' END"""
    return (
        deduplicate_ip_locations(ip_locations)
        .join(new_locations, "ip_address", "left")
        .filter(f"{change_level} IS NOT NULL")
        .selectExpr(
            "ip_address",
            f"if(ip IS NULL, 'lost', {change_level}) AS change",
            "* EXCEPT (ip_address, ip)",
        )
    )
