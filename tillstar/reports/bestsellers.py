"""Best-selling products. Ties are broken by ascending product ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, row_number

from tillstar.reports.revenue import summarize
from tillstar.warehouse.dimensions import with_product_details


def top_products(
    sales_df: DataFrame, raw_products_df: DataFrame, measure: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by ``revenue_usd`` or ``units``, with product names from the crawl results.

    Each task keeps only its local top N, and only the final top N are ranked and joined to product details.
    """
    totals_df = summarize(sales_df, ["product_id"], ["revenue_usd", "units"])
    top_df = totals_df.orderBy(desc_nulls_last(measure), "product_id").limit(top_n)
    sort_struct = (
        f"struct({measure} IS NULL, -{measure}, product_id, revenue_usd, units)"
    )
    ranked_df = top_df.selectExpr(
        f"posexplode(sort_array(collect_list({sort_struct})))"
    ).selectExpr(
        "pos + 1 AS position", "col.product_id", "col.revenue_usd", "col.units"
    )
    return with_product_details(ranked_df, raw_products_df).selectExpr(
        "position", "product_id", "product_name", "revenue_usd", "units"
    )


def top_products_per_country(sales_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each country's ``top_n`` products by revenue and their share of the country's total.

    Spark applies the rank limit before the shuffle, so no single task has to rank all of a country's products.
    """
    product_totals_df = summarize(
        sales_df, ["country_name", "product_id"], ["revenue_usd"]
    )
    rank_window = Window.partitionBy("country_name").orderBy(
        desc("revenue_usd"), "product_id"
    )
    ranked_df = product_totals_df.filter("revenue_usd IS NOT NULL").withColumn(
        "position", row_number().over(rank_window)
    )
    country_totals_df = product_totals_df.groupBy(
        col("country_name").alias("country")
    ).agg(F.sum("revenue_usd").alias("total"))
    return (
        ranked_df.filter(f"position <= {top_n}")
        .join(country_totals_df, expr("country_name <=> country"))
        .selectExpr(
            "country_name",
            "position",
            "product_id",
            "revenue_usd",
            "try_divide(double(revenue_usd), double(total)) AS share",
        )
    )
