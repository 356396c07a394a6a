"""Declared schemas of the raw inputs and their readers and writers.

Tables are Parquet files named ``<name>.parquet`` under one base folder.  A
reader checks the file's own schema first and fails on a missing column, then
reads with the declared schema so that types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "delivery_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("note_series", T.StringType()),
        T.StructField("note_number", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("delivery_date_text", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("units", T.DoubleType()),
        T.StructField("net_amount", T.DoubleType()),
        T.StructField("discount2_pct", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("remark", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_code", T.StringType()),
        T.StructField("listing_group", T.LongType()),
        T.StructField("abc_type", T.StringType()),
        T.StructField("competition_area", T.StringType()),
        T.StructField("growth_factor", T.DoubleType()),
        T.StructField("annual_plan_units", T.DoubleType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("sale_price", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("family_code", T.StringType()),
        T.StructField("standard_cost", T.DoubleType()),
        T.StructField("obsolete_flag", T.StringType()),
    ]),
    "trade_customers": T.StructType([
        T.StructField("customer_code", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("customer_type", T.StringType()),
    ]),
    "product_families": T.StructType([
        T.StructField("listing_group", T.LongType()),
        T.StructField("range_name", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("material_group", T.StringType()),
    ]),
    "provinces": T.StructType([
        T.StructField("province", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("country_code", T.IntegerType()),
    ]),
    "countries": T.StructType([
        T.StructField("country_code", T.IntegerType()),
        T.StructField("country_name", T.StringType()),
    ]),
    "channel_map": T.StructType([
        T.StructField("series_code", T.StringType()),
        T.StructField("channel_group", T.StringType()),
        T.StructField("group_type", T.StringType()),
        T.StructField("remark", T.StringType()),
    ]),
    "weekly_weather": T.StructType([
        T.StructField("station", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("temp_mean", T.DoubleType()),
        T.StructField("precip_mm", T.DoubleType()),
        T.StructField("wind_max", T.DoubleType()),
    ]),
    "race_calendar": T.StructType([
        T.StructField("race_name", T.StringType()),
        T.StructField("race_year", T.IntegerType()),
        T.StructField("race_week", T.IntegerType()),
        T.StructField("duration_days", T.DoubleType()),
    ]),
}


class MissingColumnError(ValueError):
    """A required input column is absent from a table."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail early when any of ``columns`` is missing from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, base: str, name: str, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema (Parquet, or CSV with a header row).

    The file's own header is checked first (Parquet footer or CSV header line,
    no data scan), so a missing column fails here instead of turning into a
    silent column of nulls.
    """
    schema = SCHEMAS[name]
    if fmt == "csv":
        # columns are matched by header name (never by position), whatever its case and outer spaces, and cast;
        # a value that does not parse becomes null instead of failing the job
        location = path or f"{base.rstrip('/')}/{name}.csv"
        raw = spark.read.option("header", True).option("inferSchema", False).csv(location)
        names = [c.strip().lower() for c in raw.columns]
        # of columns whose names become equal the first counts
        raw = raw.toDF(*(c if c not in names[:i] else f"{c}#{i}" for i, c in enumerate(names)))
        require_columns(raw, schema.fieldNames(), f"table {name}")
        return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    location = path or table_path(base, name)
    found = spark.read.parquet(location)
    require_columns(found, schema.fieldNames(), f"table {name}")
    return spark.read.schema(schema).parquet(location)


def read_positional(spark: SparkSession, location: str, names: list[str], fmt: str = "csv") -> DataFrame:
    """Read a table whose header is not trusted: the first columns are renamed by position.

    Used for channel maps exported with free-form headers; rows with a null
    first column are dropped.
    """
    df = (spark.read.option("header", True).csv(location) if fmt == "csv" else spark.read.parquet(location))
    if len(df.columns) < len(names):
        raise MissingColumnError(f"{location} has {len(df.columns)} columns, {len(names)} expected")
    renamed = df.select(*[df.columns[i] for i in range(len(names))]).toDF(*names)
    return renamed.dropna(subset=[names[0]])


class Sources:
    """Lazy access to the raw tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name, fmt=self.fmt)
        return self._cache[name]


def write_partitioned(df: DataFrame, path: str, partition_by=("iso_year",), mode: str = "overwrite") -> None:
    """Write a table as Parquet partitioned by its year column.

    No shuffle is added: hashing on the year alone would put a whole year in
    one task.  Each task sorts its rows by the partition columns, so it opens
    one file per year it holds.
    """
    cols = list(partition_by)
    (df.sortWithinPartitions(*cols)
       .write.mode(mode)
       .partitionBy(*cols)
       .parquet(path))
