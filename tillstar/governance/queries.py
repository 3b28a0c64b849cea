"""Role-based views and masked exports built from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.events import deduplicate_events
from tillstar.governance.views import VIEWER, union_role_views, mask_for_role
from tillstar.sources.inputs import read_events
from tillstar.sources.table import materialize_as_table
from tillstar.warehouse.queries import dim_customer
from tillstar.warehouse.sales import LINE_KEY, read_sales


def secure_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension per role, with email addresses visible to admins and masked for viewers."""
    return union_role_views(
        dim_customer(spark, data_dir).selectExpr(
            "customer_id", "customer_key", "email_address"
        )
    )


def secure_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines per role, with the buyer's IP address visible to admins and masked for viewers."""
    sales_df = read_sales(spark, data_dir)
    return union_role_views(
        sales_df.selectExpr(*LINE_KEY, "order_id", "ip_address", "sales_amount_usd")
    )


def masked_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize deduplicated events for viewers, masking PII in both the columns and the JSON payload."""
    masked_df = materialize_as_table(
        mask_for_role(deduplicate_events(read_events(spark, data_dir)), VIEWER),
        "masked_events",
    )
    return masked_df.selectExpr(
        "event_id", "collection", "time_stamp", "email_address", "ip", "payload_json"
    )
