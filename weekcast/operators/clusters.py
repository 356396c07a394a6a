"""Groups of sporadic products with a similar season, whatever their volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.operators.features import series_window
from weekcast.operators.panel import calendar_features

MONTHS = range(1, 13)
PROFILE = [*(f"share_{m}" for m in MONTHS), "autocorrelation"]
CLUSTER_COUNTS = range(2, 9)
ROWS_PER_PARTITION = 100_000


def seasonal_profiles(panel: DataFrame, products: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per product of ``products``: the 12 monthly shares of its mean weekly units, its autocorrelation and peak month.

    Only training weeks count.  The autocorrelation of neighbouring weeks is 0 where it is undefined.
    """
    weeks = calendar_features(panel.where(F.col("iso_year") < cfg.test_year).join(products.select("sku"), "sku", "left_semi"))
    paired = F.when(F.col("next").isNotNull(), F.col("units"))
    correlation = F.try_divide(F.covar_pop(paired, F.col("next")), F.stddev_pop(paired) * F.stddev_pop("next"))
    means = weeks.withColumn("next", F.lead("units").over(series_window())).groupBy("sku").agg(
        F.array(*(F.coalesce(F.avg(F.when(F.col("month") == m, F.col("units"))), F.lit(0.0)) for m in MONTHS)).alias("means"),
        F.coalesce(correlation, F.lit(0.0)).alias("autocorrelation"))
    total = F.aggregate("means", F.lit(0.0), lambda a, x: a + x)
    return means.select("sku", *(F.coalesce(F.try_divide(F.col("means")[m - 1], total), F.lit(0.0)).alias(f"share_{m}") for m in MONTHS),
                        "autocorrelation", F.array_position("means", F.array_max("means")).cast("int").alias("peak_month"))


def scaled(profiles: DataFrame) -> DataFrame:
    """(sku, features): each number of the profile with mean 0 and SD 1, or 0 if it is constant.

    Rows are spread and ordered by product, in a number of partitions that depends
    on the data only, so that seeded fits repeat.
    """
    s = profiles.agg(F.count(F.lit(1)).alias("n"), *(f(c).alias(f"{name}_{c}") for c in PROFILE for name, f in (("mean", F.avg), ("sd", F.stddev_pop)))).first()

    def value(c: str):
        return (F.col(c) - s[f"mean_{c}"]) / s[f"sd_{c}"] if (s[f"sd_{c}"] or 0.0) > 1e-12 else F.lit(0.0)

    # rounding hides the last bits, which differ between a product and the same one at another volume
    numbers = F.array(*(F.round(value(c), 9) for c in PROFILE))
    return (profiles.select("sku", array_to_vector(numbers).alias("features"))
            .repartition(s["n"] // ROWS_PER_PARTITION + 1, "sku").sortWithinPartitions("sku"))


def cluster(profiles: DataFrame, seed: int = DEFAULT.seed) -> tuple[DataFrame, list[tuple[int, float]]]:
    """``profiles`` with ``cluster``, and the mean silhouette of every number of clusters tried.

    K-means runs for 2 to 8 clusters; the greatest mean silhouette (squared
    Euclidean distance, which needs one pass instead of all pairs) decides.
    Clusters are numbered by falling size, ties by smallest product.  With fewer than
    three different profiles all products get 0.
    """
    points = scaled(profiles).checkpoint()
    different = points.select("features").distinct().limit(CLUSTER_COUNTS[-1]).count()
    if different < 3:
        return profiles.withColumn("cluster", F.lit(0)), []
    judge, tried = ClusteringEvaluator(), []
    for k in (k for k in CLUSTER_COUNTS if k <= different):
        found = KMeans(k=k, seed=seed, initSteps=5, maxIter=300, tol=1e-9).fit(points).transform(points)
        tried.append((judge.evaluate(found), -k, found))
    best = max(tried, key=lambda t: t[:2])[2]
    sizes = best.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"), F.min("sku").alias("first")).collect()
    order = [r["prediction"] for r in sorted(sizes, key=lambda r: (-r["n"], r["first"]))]
    number = F.array_position(F.array(*(F.lit(p) for p in order)), F.col("prediction")) - 1
    return profiles.join(best.select("sku", number.cast("int").alias("cluster")), "sku"), [(-k, s) for s, k, _ in tried]


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Size and mean profile of every cluster."""
    return clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_skus"), *(F.avg(c).alias(c) for c in PROFILE))
