"""Product and customer dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.exprs import fold_ascii

# Autonomous community (exact, upper-case spelling) -> macro-region.
MACRO_REGIONS = {
    "GALICIA": "Noroeste",
    "ASTURIAS": "Norte", "CANTABRIA": "Norte", "PAIS VASCO": "Norte", "NAVARRA": "Norte", "LA RIOJA": "Norte",
    "ARAGON": "Noreste", "CATALUÑA": "Noreste", "ISLAS BALEARES": "Noreste",
    "COMUNIDAD DE MADRID": "Centro", "CASTILLA Y LEON": "Centro", "CASTILLA-LA MANCHA": "Centro",
    "EXTREMADURA": "Centro",
    "COMUNIDAD VALENCIANA": "Este",
    "REGION DE MURCIA": "Sur", "ANDALUCIA": "Sur", "CEUTA": "Sur", "MELILLA": "Sur",
    "CANARIAS": "Canarias",
}
OTHER_REGION = "Otros"
UNKNOWN_FAMILY = "DESCONOCIDO"
UNKNOWN_AREA = "SIN_AREA"


def macro_region(community) -> F.Column:
    """Exact, case-sensitive community lookup; 'Otros' for anything else."""
    pairs = []
    for k, v in MACRO_REGIONS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), community), F.lit(OTHER_REGION))


def _one_row_per(df: DataFrame, key: str, key_expr=None) -> DataFrame:
    """One row per key; when a key repeats, all columns come from one listing.

    ``min`` over a struct picks one whole listing deterministically.
    """
    k = key_expr if key_expr is not None else F.col(key)
    others = [c for c in df.columns if c != key]
    return (df.withColumn(key, k)
              .groupBy(key)
              .agg(F.min(F.struct(*others)).alias("_r"))
              .select(key, "_r.*"))


def region_recode(provinces: DataFrame) -> DataFrame:
    return (provinces.select("community").distinct()
            .select("community", macro_region(F.col("community")).alias("region")))


def product_dimension(products: DataFrame, families: DataFrame) -> DataFrame:
    """Clean product master, one row per trimmed product code, with family attributes."""
    prod = _one_row_per(products.withColumnRenamed("product_code", "sku"), "sku", F.trim(F.col("sku")))
    fam = _one_row_per(families.where(F.col("listing_group").isNotNull()), "listing_group")
    fam = fam.select("listing_group",
                     F.col("range_name").alias("_range"),
                     F.col("product_type").alias("_type"),
                     F.col("material_group").alias("_material"))
    annual = F.coalesce(F.col("annual_plan_units"), F.lit(0.0))
    return (prod.join(fam, "listing_group", "left")
            .select(
                "sku",
                F.coalesce(F.substring(F.upper(F.col("abc_type")), 1, 1), F.lit("C")).alias("abc_class"),
                F.coalesce(F.col("growth_factor"), F.lit(1.0)).alias("growth_factor"),
                annual.alias("annual_plan_units"),
                (annual / 52.0).alias("weekly_plan"),
                F.coalesce(F.col("list_price"), F.lit(0.0)).alias("list_price"),
                F.coalesce(F.col("sale_price"), F.lit(0.0)).alias("sale_price"),
                F.col("standard_cost"),
                F.coalesce(F.col("_range"), F.lit(UNKNOWN_FAMILY)).alias("range_name"),
                F.coalesce(F.col("_type"), F.lit(UNKNOWN_FAMILY)).alias("product_type"),
                F.coalesce(F.col("_material"), F.lit(UNKNOWN_FAMILY)).alias("material_group"),
                F.coalesce(F.col("competition_area"), F.lit(UNKNOWN_AREA)).alias("competition_area"),
                "description",
                "family_code",
                F.coalesce(F.lower(F.trim(F.col("obsolete_flag"))) == "si", F.lit(False)).alias("obsolete"),
                "obsolete_flag",
            ))


def normalize_categories(product_dim: DataFrame) -> DataFrame:
    """ASCII-folded category columns used as model inputs."""
    return product_dim.select(
        "sku",
        fold_ascii(F.col("range_name")).alias("range_cat"),
        fold_ascii(F.col("product_type")).alias("type_cat"),
        fold_ascii(F.col("material_group")).alias("material_cat"),
        fold_ascii(F.col("competition_area")).alias("area_cat"),
    )


def customer_dimension(customers: DataFrame, provinces: DataFrame) -> DataFrame:
    """One row per customer code with province, community and macro-region."""
    cust = _one_row_per(customers.select("customer_code", "municipality", "province", "country_code",
                                         "customer_type"), "customer_code")
    prov = _one_row_per(provinces.select("province", "community"), "province")
    return (cust.join(F.broadcast(prov), "province", "left")
            .select("customer_code", "municipality", "province", "community",
                    macro_region(F.col("community")).alias("region"),
                    "country_code", "customer_type"))


def channel_lookup(channel_map: DataFrame) -> DataFrame:
    """series_code -> channel_group, one row per non-null code."""
    return (channel_map.where(F.col("series_code").isNotNull())
            .groupBy("series_code").agg(F.min("channel_group").alias("channel_group")))
