"""Market scope, hygiene and enrichment of typed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.operators.dimensions import OTHER_REGION, channel_lookup

SCOPED_COLUMNS = ["line_id", "delivery_date", "iso_year", "iso_week", "sku", "customer_code",
                  "channel_group", "units", "net_amount", "discount2_pct"]


def with_channel(typed: DataFrame, channel_map: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Attach ``channel_group`` by exact series code; default 'Otros'.

    The channel map is a fixed lookup of a handful of codes, so it is broadcast.
    """
    ch = F.broadcast(channel_lookup(channel_map))
    return (typed.join(ch, typed["note_series"] == ch["series_code"], "left")
                 .drop("series_code")
                 .withColumn("channel_group", F.coalesce(F.col("channel_group"), F.lit(cfg.default_channel))))


def home_customers(customers: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Customer codes with at least one listing in the home market."""
    return customers.where(F.col("country_code") == cfg.home_country).select("customer_code").distinct()


def _home_lines(typed: DataFrame, customers: DataFrame, channel_map: DataFrame,
                cfg: ForecastConfig) -> DataFrame:
    lines = with_channel(typed, channel_map, cfg).where(F.col("iso_year") >= cfg.min_iso_year)
    # left_semi: a customer listed twice never duplicates a line
    return lines.join(home_customers(customers, cfg), "customer_code", "left_semi")


def market_scope(typed: DataFrame, customers: DataFrame, channel_map: DataFrame,
                 cfg: ForecastConfig = DEFAULT, extra: list[str] | None = None) -> DataFrame:
    """Home-market, non-fleet lines from ``min_iso_year`` on (units of any sign); ``extra`` columns stay."""
    return (_home_lines(typed, customers, channel_map, cfg)
            .where(F.col("channel_group") != cfg.fleet_channel)
            .select(*SCOPED_COLUMNS, *(extra or [])))


def fleet_lines(typed: DataFrame, customers: DataFrame, channel_map: DataFrame,
                cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Side output of the scope: home-market fleet lines from ``min_iso_year`` on."""
    return (_home_lines(typed, customers, channel_map, cfg)
            .where(F.col("channel_group") == cfg.fleet_channel)
            .select(*SCOPED_COLUMNS))


def fleet_weekly_demand(fleet: DataFrame) -> DataFrame:
    return (fleet.groupBy("sku", "iso_year", "iso_week")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.greatest(F.sum("units"), F.lit(0.0)).alias("units"),
                      F.sum("net_amount").alias("net_amount")))


def _obsolete_skus(product_dim: DataFrame) -> DataFrame:
    return product_dim.where(F.col("obsolete")).select("sku").distinct()


def hygiene_filter(scoped: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Drop returns, zero lines and sales of obsolete products.

    Lines of unknown products or with a null flag are kept (anti-join).
    """
    return (scoped.where(F.col("units") > 0)
                  .join(_obsolete_skus(product_dim), "sku", "left_anti")
                  .select("line_id", "iso_year", "iso_week", "sku", "customer_code", "channel_group",
                          "units", "net_amount"))


def hygiene_drop_counts(scoped: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Lines the hygiene filter drops, by reason (a line counts once, first reason wins)."""
    obs = _obsolete_skus(product_dim).withColumn("_obsolete", F.lit(True))
    reason = (F.when(F.col("units") < 0, "return")
               .when(F.col("units") == 0, "zero_units")
               .when(F.col("_obsolete").isNotNull(), "obsolete_product"))
    return (scoped.join(obs, "sku", "left")
                  .select(reason.alias("reason"))
                  .where(F.col("reason").isNotNull())
                  .groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines")))


def enrich_lines(typed: DataFrame, channel_map: DataFrame, customer_dim: DataFrame,
                 cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Channel, customer place and macro-region per typed line, never duplicating a line."""
    return (with_channel(typed, channel_map, cfg)
            .join(customer_dim, "customer_code", "left")
            .select("line_id", "iso_year", "iso_week", "sku", "customer_code", "channel_group",
                    "municipality", "province", "community",
                    F.coalesce(F.col("region"), F.lit(OTHER_REGION)).alias("region"),
                    "country_code", "customer_type", "units", "net_amount"))
