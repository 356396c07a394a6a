"""Which rows fits see, and hand-computed cases of small helpers."""

import math

from pyspark.sql import functions as F

from weekcast.functions import dates
from weekcast.functions.exprs import fold_ascii
from weekcast.functions.quantiles import exact_quantiles
from weekcast.models import training
from weekcast.operators import folds


def test_holdouts_keep_all_other_training_rows(spark):
    rows = spark.range(100).select(F.col("id").cast("int").alias("t"))
    fit = {}
    for kind in ("purged", "last", "none"):
        split = training.split_rows(rows, 79, F.col("t") >= 92, holdout=kind).rows
        fit[kind] = {r["role"]: r["count"] for r in split.groupBy("role").count().collect()}
    assert fit == {"purged": {"fit": 56, "validation": 12, "test": 8}, "last": {"fit": 68, "validation": 12, "test": 8},
                   "none": {"fit": 80, "test": 8}}


def test_folding_spells_out_joined_characters(spark):
    df = spark.createDataFrame([("a½b ﬁ ế…",), ("日本",), ("",)], "s string")
    assert [r[0] for r in df.select(fold_ascii(F.col("s"))).collect()] == ["a12b fi e...", "", ""]


def test_lenient_date_needs_its_prepositions(spark):
    df = spark.createDataFrame([("30 de julio de 2021",), ("30 xx julio yy 2021",)], "s string")
    assert [str(r[0]) for r in df.select(dates.parse_lenient_date(F.col("s"))).collect()] == ["2021-07-30", "None"]


def test_quantiles_of_mostly_equal_values(spark):
    zeros = spark.range(1000).select(F.lit(None).cast("string").alias("g"), F.lit(0.0).alias("v"))
    df = zeros.unionByName(spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0)], "g string, v double"))
    got = {r["g"]: (r["n"], r["m"]) for r in exact_quantiles(df, ["g"], "v", {"m": 0.5}).collect()}
    assert got["a"] == (2, 2.0) and got[None][0] == 1001


def test_sample_size_is_exact(spark):
    skus = spark.range(180).select(F.col("id").cast("string").alias("sku"))
    assert folds.sku_sample(skus, 0.35, 42).count() == 63
