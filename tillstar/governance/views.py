"""Role-based views that expose PII to admins only. Stored values are never modified."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstar.functions.masking import mask_email, mask_ip
from tillstar.governance.payloads import mask_fields
from tillstar.sources.inputs import create_literal_df

ADMIN = "admin"
VIEWER = "viewer"

# Masking functions for PII columns, matched by name in any table, and for PII fields in the JSON payload.
MASKS = {
    "email_address": mask_email,
    "email_at_order": mask_email,
    "current_email": mask_email,
    "ip": mask_ip,
    "ip_address": mask_ip,
}
PAYLOAD_COLUMN = "payload_json"
PAYLOAD_MASKS = {"email_address": mask_email, "ip": mask_ip}


def mask_for_role(df: DataFrame, role: str) -> DataFrame:
    """Mask PII columns and payload fields for every role except ``admin``."""
    if role == ADMIN:
        return df
    masked_df = df.withColumns(
        {name: mask(col(name)) for name, mask in MASKS.items() if name in df.columns}
    )
    return (
        mask_fields(masked_df, PAYLOAD_COLUMN, PAYLOAD_MASKS)
        if PAYLOAD_COLUMN in df.columns
        else masked_df
    )


def union_role_views(df: DataFrame) -> DataFrame:
    """Union the admin and viewer views, adding a ``role`` column to distinguish them."""
    admin_df, viewer_df = (
        mask_for_role(df, role).selectExpr(f"'{role}' AS role", "*")
        for role in (ADMIN, VIEWER)
    )
    return admin_df.union(viewer_df)


def visible_values(views: Mapping[str, DataFrame], role: str) -> DataFrame:
    """Count rows per value of each PII column in a role's views, for use in access reviews.

    A view with no PII columns yields one row with its total row count and a null ``column_name`` and ``value``.
    """
    unpivoted_dfs, placeholder_rows = [], []
    for name, view_df in views.items():
        stack_args = [
            f"'{column}', {column}" for column in view_df.columns if column in MASKS
        ]
        if not stack_args:
            stack_args = ["NULL, NULL"]
            placeholder_rows = [*placeholder_rows, (name, None, None, 0)]
        unpivoted_dfs.append(
            view_df.selectExpr(
                f"'{name}'", f"stack({len(stack_args)}, {', '.join(stack_args)})", "1"
            )
        )
    ddl = "model string, column_name string, value string, weight int"
    weighted_df = reduce(
        DataFrame.union,
        unpivoted_dfs,
        create_literal_df(unpivoted_dfs[0].sparkSession, placeholder_rows, ddl),
    )
    grouped = weighted_df.groupBy(
        lit(role).alias("role"), "model", "column_name", "value"
    )
    return grouped.agg(F.sum("weight").alias("row_count"))
