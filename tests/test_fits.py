"""How fits read their rows, and the fill values learned for them, on made-up rows."""

from pyspark.sql import functions as F

from weekcast.models import training
from weekcast.plans.stages import CATEGORICAL_FEATURES


def test_regular_fit_computes_its_rows_once(spark):
    """However many passes a fit needs, the rows behind it are computed a single time."""
    n, seen = 400, spark.sparkContext.accumulator(0)

    def demand(i):
        seen.add(1)
        return float(i * 37 % 11 + 1)

    numeric, _ = training.model_inputs()
    inputs = {c: F.rand(k) * 10 for k, c in enumerate(numeric)} | {c: F.when(F.col("id") % 3 == 0, "a").otherwise("b") for c in CATEGORICAL_FEATURES}
    rows = spark.range(n).withColumns(inputs | {"role": F.lit("fit"), "target": F.udf(demand, "double")("id")})
    model = training.fit_regular(rows)
    assert seen.value == n
    scored = training.score_regular(model, rows)
    assert scored.where("pred > 0").count() == n


def test_typical_values(spark):
    rows = spark.createDataFrame([(1, 10.0, None, 4.0), (2, None, None, 4.0), (9, 30.0, None, -4.0), (9, 20.0, None, 5.0), (1, None, None, 6.0)],
                                 "a int, b double, c double, d double")
    assert training.typical_values(rows, ["a", "b", "c", "d"]) == {"a": 2.0, "b": 20.0, "c": 0.0, "d": 4.0}
    assert training.typical_values(rows.limit(0), ["a", "b"]) == {"a": 0.0, "b": 0.0}


def test_fits_use_all_cores(spark):
    """Rows enough for several cores are not left to one, few rows are not scattered, and many need tasks of bounded size."""
    cores = spark.sparkContext.defaultParallelism
    parts = {n: training.in_full_tasks(spark.range(0, n, 1, 4 * cores)).rdd.getNumPartitions() for n in (0, 1_500, 2_000 * cores, 20_000 * 3 * cores)}
    assert parts == {0: 1, 1_500: 1, 2_000 * cores: cores, 20_000 * 3 * cores: 3 * cores}
