"""Exact and approximate grouped quantiles that never hold a whole group in one task.

``percentile`` keeps every value of a group in memory; on a large panel one
demand class can hold a third of all rows.  The exact version here sorts the
values with a range-partitioned exchange instead, ranks them globally, and
picks the two order statistics around each requested position (linear
interpolation between order statistics, as NumPy's default).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.operators.evaluation import cumulative_sum


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group of ``keys`` with ``n`` and one column per named probability.

    Null values are ignored.  Groups are few (classes, folds x features), so
    their counts and the wanted ranks are computed on the driver; the values
    themselves stay distributed.
    """
    if not keys:
        raise ValueError("exact_quantiles needs at least one group key (use a constant column)")
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # equal values are one row from here on, however many there are
    times = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = cumulative_sum(times, [F.col(k).asc_nulls_first() for k in keys] + [F.col("_v").asc()], "_c", "_before")
    counts = ranked.groupBy(*keys).agg(F.sum("_c").alias("n"), F.min("_before").alias("_start")).collect()
    spark = df.sparkSession
    key_types = dict(df.dtypes)
    if not counts:
        schema = ", ".join([f"`{k}` {key_types[k]}" for k in keys] + ["n long"] +
                           [f"`{name}` double" for name in probs])
        return spark.createDataFrame([], schema)
    wanted = []
    for row in counts:
        for name, p in probs.items():
            h = (row["n"] - 1) * p
            start = int(row["_start"])
            wanted.append(tuple(row[k] for k in keys) + (name, start + math.floor(h), start + math.ceil(h), h - math.floor(h)))
    schema = ", ".join([f"`{k}` {key_types[k]}" for k in keys] +
                       ["_q string", "_lo long", "_hi long", "_frac double"])
    picks = F.broadcast(spark.createDataFrame(wanted, schema).select(F.struct(*keys).alias("_g"), "_q", "_lo", "_hi", "_frac"))
    rows = ranked.select(F.struct(*keys).alias("_k"), "_v", "_c", "_before")
    end = F.col("_before") + F.col("_c")
    holds = [(F.col("_before") <= F.col(c)) & (F.col(c) < end) for c in ("_lo", "_hi")]
    got = (rows.join(picks, F.col("_k").eqNullSafe(F.col("_g")) & (holds[0] | holds[1]))
           .groupBy("_g", "_q", "_frac").agg(F.min("_v").alias("_vlo"), F.max("_v").alias("_vhi"))
           .select(*[F.col("_g")[k].alias(k) for k in keys], "_q",
                   (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_val")))
    wide = got.groupBy(*keys).pivot("_q", list(probs)).agg(F.first("_val"))
    cnt = spark.createDataFrame([tuple(r[k] for k in keys) + (r["n"],) for r in counts],
                                ", ".join([f"`{k}` {key_types[k]}" for k in keys] + ["n long"]))
    return cnt.join(wide, keys, "left")


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     accuracy: int = 1000) -> DataFrame:
    """Grouped quantiles with rank error at most 1/accuracy of the group size (mergeable sketch)."""
    arr = F.percentile_approx(F.col(value), [float(p) for p in probs.values()], accuracy)
    g = df.groupBy(*keys).agg(F.count(F.col(value)).alias("n"), arr.alias("_qs"))
    return g.select(*keys, "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(probs)])
