"""Returned lines matched with the sale they most likely undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["customer_code", "sku", "delivery_date"]


def match_returns(typed: DataFrame) -> DataFrame:
    """Every line with negative units beside the same customer's latest earlier sale of the product.

    Among several sales on that date the greatest ``line_id`` is taken; a sale on
    the day of the return counts, and returns without a sale keep nulls.

    All returns of a customer, product and day share their sale, so the search runs
    over days: a window holds at most one row per calendar day, even for a
    customer and product with a large part of all lines.
    """
    sold = F.col("units") > 0
    sale = F.struct(F.col("line_id").alias("sale_line_id"), F.col("delivery_date").alias("sale_date"), F.col("units").alias("sale_units"))
    days = typed.where(F.col("units") != 0).groupBy(*PLACE).agg(
        F.max(F.when(sold, sale)).alias("sale"), F.count_if(F.col("units") < 0).alias("n_returns"))
    so_far = Window.partitionBy("customer_code", "sku").orderBy("delivery_date")
    found = days.withColumn("sale", F.last("sale", ignorenulls=True).over(so_far)).where(F.col("n_returns") > 0)
    return (typed.where(F.col("units") < 0).select("line_id", "units", *PLACE)
            .join(found.where(F.col("sale").isNotNull()).select(*PLACE, "sale.*"), PLACE, "left")
            .select("line_id", "sku", "customer_code", F.col("delivery_date").alias("return_date"), "units",
                    "sale_line_id", "sale_date", "sale_units", F.date_diff("delivery_date", "sale_date").alias("days_since")))
