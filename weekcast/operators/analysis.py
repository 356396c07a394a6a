"""Market analyses over the analysis star: country share, seasonality, channel demand, hygiene profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions import dates
from weekcast.functions.exprs import computed_once
from weekcast.functions.quantiles import exact_quantiles
from weekcast.session import shared_dir

HOME_NAME = "ESPAÑA"
DAMAGED_HOME_NAME = "ESPAA"
OTHER_COUNTRY = "OTROS"


def analysis_star(current: DataFrame, customers: DataFrame, product_dim: DataFrame,
                  countries: DataFrame) -> DataFrame:
    """Current lines with a known customer and product, lenient dates and a repaired country name."""
    cust = (customers.groupBy("customer_code")
            .agg(F.min(F.struct("country_code", "customer_type")).alias("_c"))
            .select("customer_code", "_c.country_code", "_c.customer_type"))
    flags = product_dim.select("sku", "obsolete_flag")
    names = (countries.groupBy("country_code").agg(F.min("country_name").alias("_name"))
             .select("country_code",
                     F.when(F.col("_name") == DAMAGED_HOME_NAME, HOME_NAME).otherwise(F.col("_name")).alias("_name")))
    d = F.col("delivery_date")
    base = (computed_once(current, "delivery_date", dates.parse_lenient_date(F.col("delivery_date_text")))
            .select("line_id", "delivery_date", F.trim("product_code").alias("sku"), "customer_code", "units", "net_amount")
            .join(flags, "sku", "inner")
            .join(cust, "customer_code", "inner")
            .join(F.broadcast(names), "country_code", "left"))
    return base.select(
        "line_id", "delivery_date",
        F.year(d).cast("int").alias("cal_year"), F.month(d).cast("int").alias("cal_month"),
        "sku", "customer_code", "country_code",
        F.coalesce("_name", F.lit(OTHER_COUNTRY)).alias("country_name"),
        "customer_type", "obsolete_flag", "units", "net_amount")


def market_share_by_country(star: DataFrame, top: int = 10) -> DataFrame:
    """Revenue share per country on positive lines with rank (few rows: one per country)."""
    per = (star.where(F.col("units") > 0).groupBy("country_name")
           .agg(F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("revenue")))
    # one row per country: a tiny table, ordered in a single partition
    w = Window.orderBy(F.col("revenue").desc(), F.col("country_name").asc())
    total = Window.partitionBy(F.lit(1))
    return per.select(
        "country_name", "revenue",
        (100.0 * F.col("revenue") / F.sum("revenue").over(total)).alias("share_pct"),
        F.row_number().over(w).cast("int").alias("rank")) \
        .withColumn("in_top10", F.col("rank") <= top) \
        .withColumn("is_home", F.col("country_name") == HOME_NAME)


def _home_active(star: DataFrame, home: int) -> DataFrame:
    return star.where((F.col("country_code") == home) & (F.col("units") > 0)
                      & (F.col("obsolete_flag") == "No") & F.col("delivery_date").isNotNull())


def monthly_seasonality(star: DataFrame, home: int = 108, first_year: int = 2018, last_year: int = 2024) -> DataFrame:
    return (_home_active(star, home).where(F.col("cal_year").between(first_year, last_year))
            .groupBy("cal_year", "cal_month").agg(F.sum("units").alias("units")))


def fortnightly_channel_demand(star: DataFrame, home: int = 108, fleet_type: str = "FLEET") -> DataFrame:
    """Units in 14-day buckets ending on Sundays, per channel, empty buckets included.

    The first bucket of a channel ends on the first Sunday on or after its
    earliest date.  Buckets are generated per channel with ``sequence`` over
    the (small) per-channel date range and left-joined to the sums.  Both the
    date range and the sums come from one table of daily sums.
    """
    shared_dir(star.sparkSession)
    channel = F.when(F.col("customer_type") == fleet_type, "FLEET").otherwise("REGULAR")
    days = (_home_active(star, home).groupBy(channel.alias("channel"), "delivery_date").agg(F.sum("units").alias("units"))
            .checkpoint())
    first_sunday = F.next_day(F.date_sub(F.col("_first"), 1), "Sun")
    bounds = days.groupBy("channel").agg(F.min("delivery_date").alias("_first"), F.max("delivery_date").alias("_last")) \
        .withColumn("_anchor", first_sunday)
    n_buckets = F.ceil(F.datediff(F.col("_last"), F.col("_anchor")) / 14.0)
    grid = bounds.select("channel", "_anchor",
                         F.explode(F.sequence(F.lit(0), F.greatest(n_buckets, F.lit(0)).cast("int"))).alias("_b"))
    grid = grid.select("channel", F.date_add(F.col("_anchor"), F.col("_b") * 14).alias("bucket_end"))
    with_anchor = days.join(F.broadcast(bounds.select("channel", "_anchor")), "channel")
    k = F.greatest(F.ceil(F.datediff(F.col("delivery_date"), F.col("_anchor")) / 14.0), F.lit(0)).cast("int")
    sums = (with_anchor.withColumn("bucket_end", F.date_add(F.col("_anchor"), k * 14))
            .groupBy("channel", "bucket_end").agg(F.sum("units").alias("units")))
    return (grid.join(sums, ["channel", "bucket_end"], "left")
                .select("channel", "bucket_end", F.coalesce("units", F.lit(0.0)).alias("units")))


def channel_volatility(buckets: DataFrame) -> DataFrame:
    stats = buckets.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_buckets"), F.avg("units").alias("mean"), F.stddev_samp("units").alias("sd"),
        F.min("units").alias("min"), F.max("units").alias("max"))
    q = exact_quantiles(buckets, ["channel"], "units", {"q25": 0.25, "median": 0.5, "q75": 0.75}).drop("n")
    return (stats.join(q, "channel", "left")
                 .select("channel", "n_buckets", "mean", "sd", "min", "q25", "median", "q75", "max",
                         (F.col("sd") / F.col("mean")).alias("cv")))


def data_quality_profile(star: DataFrame) -> DataFrame:
    """Lines by cleaned obsolete flag and by sign of units (both sign rows always present)."""
    trimmed = F.trim(F.col("obsolete_flag"))
    capitalized = F.concat(F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substr(trimmed, F.lit(2))))
    flag = F.coalesce(capitalized, F.lit("Nan"))
    flags = star.groupBy(flag.alias("value")).agg(F.count(F.lit(1)).alias("n_lines")) \
        .select(F.lit("obsolete_flag").alias("measure"), "value", "n_lines")
    signs = star.agg(F.count_if(F.col("units") > 0).alias("positive"),
                     F.count_if(F.col("units") <= 0).alias("non_positive"))
    signs = signs.select(F.explode(F.array(
        F.struct(F.lit("positive").alias("value"), F.col("positive").alias("n_lines")),
        F.struct(F.lit("non_positive").alias("value"), F.col("non_positive").alias("n_lines")))).alias("s")) \
        .select(F.lit("units_sign").alias("measure"), F.col("s.value").alias("value"),
                F.col("s.n_lines").alias("n_lines"))
    return flags.unionByName(signs).select("measure", "value", F.col("n_lines").cast("long"))

