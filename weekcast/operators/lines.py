"""Delivery lines: current version per line, typing, and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions import dates
from weekcast.functions.exprs import computed_once

LINE_COLUMNS = [
    "line_id", "note_series", "note_number", "line_no", "delivery_date_text", "product_code",
    "customer_code", "units", "net_amount", "discount2_pct", "loaded_at", "remark",
]

TYPED_COLUMNS = [
    "line_id", "delivery_date", "iso_year", "iso_week", "sku", "customer_code", "note_series",
    "units", "net_amount", "discount2_pct", "loaded_at",
]


TYPING_INPUTS = ["line_id", "note_series", "delivery_date_text", "product_code", "customer_code", "units",
                 "net_amount", "discount2_pct", "loaded_at"]
"""Columns read by typing, validation and the market analyses (free-text remarks excluded)."""


def current_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every line_id (greatest ``loaded_at``).

    Exact repeats collapse; the result does not depend on the order or the
    number of times rows arrive.  Few lines have more than one version, so they
    are sorted once, after the shuffle on ``line_id``; an aggregate would sort
    them before it, too.  Pass ``columns`` to carry only what later steps read
    (the scan is pruned to them; free-text remarks never reach the shuffle).
    """
    wanted = columns or LINE_COLUMNS
    cols = [c for c in wanted if c in lines.columns and c != "line_id"]
    later = F.lead(F.lit(True)).over(Window.partitionBy("line_id").orderBy("loaded_at"))
    return lines.select("line_id", *cols).withColumn("_later", later).where(F.col("_later").isNull()).drop("_later")


def parse_dates(lines: DataFrame) -> DataFrame:
    """Strict Spanish date of each distinct (line_id, loaded_at) version."""
    return (lines.select("line_id", "loaded_at", "delivery_date_text")
                 .dropDuplicates(["line_id", "loaded_at"])
                 .select("line_id", "loaded_at",
                         dates.parse_spanish_date(F.col("delivery_date_text")).alias("delivery_date")))


def parse_lenient(lines: DataFrame) -> DataFrame:
    """Lenient date with calendar year and month of each distinct version."""
    versions = lines.select("line_id", "loaded_at", "delivery_date_text").dropDuplicates(["line_id", "loaded_at"])
    return (computed_once(versions, "delivery_date", dates.parse_lenient_date(F.col("delivery_date_text")))
                 .select("line_id", "loaded_at", "delivery_date")
                 .withColumn("cal_year", F.year("delivery_date").cast("int"))
                 .withColumn("cal_month", F.month("delivery_date").cast("int")))


def type_lines(current: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed lines, including those with an unreadable date (null ``delivery_date``); ``extra`` columns stay.

    Use :func:`typed_lines` and :func:`quarantined_lines` to split them.
    """
    return (computed_once(current, "delivery_date", dates.parse_spanish_date(F.col("delivery_date_text")))
            .select(
                "line_id",
                "delivery_date",
                dates.iso_year(F.col("delivery_date")).alias("iso_year"),
                dates.iso_week(F.col("delivery_date")).alias("iso_week"),
                F.trim(F.col("product_code")).alias("sku"),
                "customer_code",
                "note_series",
                F.coalesce(F.col("units"), F.lit(0.0)).alias("units"),
                F.coalesce(F.col("net_amount"), F.lit(0.0)).alias("net_amount"),
                F.coalesce(F.col("discount2_pct"), F.lit(0.0)).alias("discount2_pct"),
                "loaded_at",
                "delivery_date_text",
                *(extra or []),
            ))


def typed_lines(current: DataFrame) -> DataFrame:
    """Typed current lines with a readable date (one row per line_id)."""
    return type_lines(current).where(F.col("delivery_date").isNotNull()).select(*TYPED_COLUMNS)


def quarantined_lines(current: DataFrame) -> DataFrame:
    """Current lines whose date could not be read, with the raw text."""
    return (type_lines(current).where(F.col("delivery_date").isNull())
            .select("line_id", "loaded_at", "delivery_date_text",
                    F.lit("bad_date").alias("reason")))


def quarantine_report(current: DataFrame, product_skus: DataFrame, customers: DataFrame,
                      channel_map: DataFrame) -> DataFrame:
    """Counts of current lines by data-quality problem (all six reasons).

    Lookups are semi/anti-join style flags from left joins on de-duplicated
    keys, so a line never fans out; every count comes from one aggregate.
    """
    known_sku = product_skus.select("sku").distinct().withColumn("_sku_ok", F.lit(True))
    known_cust = customers.select("customer_code").distinct().withColumn("_cust_ok", F.lit(True))
    known_series = (channel_map.where(F.col("series_code").isNotNull())
                    .select("series_code").distinct().withColumn("_series_ok", F.lit(True)))
    flagged = (current
               .withColumn("sku", F.trim("product_code"))
               .join(known_sku, "sku", "left")
               .join(known_cust, "customer_code", "left")
               .join(F.broadcast(known_series), F.col("note_series") == F.col("series_code"), "left")
               .select(
                   dates.parse_spanish_date(F.col("delivery_date_text")).isNull().alias("bad_date"),
                   F.col("_sku_ok").isNull().alias("unknown_product"),
                   F.col("_cust_ok").isNull().alias("unknown_customer"),
                   F.col("units").isNull().alias("null_units"),
                   F.col("net_amount").isNull().alias("null_amount"),
                   F.col("_series_ok").isNull().alias("unmapped_series"),
               ))
    reasons = ["bad_date", "unknown_product", "unknown_customer", "null_units", "null_amount",
               "unmapped_series"]
    counts = flagged.agg(F.count(F.lit(1)).alias("_n"),
                         *[F.count_if(F.col(r)).alias(r) for r in reasons])
    stacked = counts.select(
        "_n",
        F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n_lines")) for r in reasons]))
         .alias("s"))
    return stacked.select(
        F.col("s.reason").alias("reason"),
        F.col("s.n_lines").cast("long").alias("n_lines"),
        (F.lit(100.0) * F.col("s.n_lines") / F.col("_n")).alias("share_pct"))
