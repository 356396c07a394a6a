"""Batch outputs of a run, written as Parquet partitioned by ISO year.

    python -m weekcast.plans.outputs <base folder of raw tables> <output folder>

writes the typed lines with their quarantine, the scoped lines with the fleet
side table, the hygiene drop counts, the panel, the feature matrix and the
planning table.  Each writer is also callable on its own.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from weekcast.operators import clusters, lines, provincial, reporting, scope
from weekcast.plans import jobs
from weekcast.plans.stages import Stages
from weekcast.session import build_session
from weekcast.sources.tables import write_partitioned


def write_typed_lines(spark: SparkSession, base: str, out: str) -> None:
    """Typed current lines by ISO year, and the quarantined lines (unreadable dates) beside them."""
    st = Stages(spark, base)
    write_partitioned(st.typed, f"{out}/typed_lines")
    lines.quarantined_lines(st.current_for_typing).write.mode("overwrite").parquet(f"{out}/quarantine")


def write_scoped_lines(spark: SparkSession, base: str, out: str) -> None:
    """Scoped lines, the home-market fleet lines as a separate table, and the hygiene drop counts."""
    st = Stages(spark, base)
    write_partitioned(st.scoped, f"{out}/scoped_lines")
    write_partitioned(scope.fleet_lines(st.typed, st.src.trade_customers, st.src.channel_map), f"{out}/fleet_lines")
    scope.hygiene_drop_counts(st.scoped, st.product_dim).write.mode("overwrite").parquet(f"{out}/hygiene_drops")


def write_panel(spark: SparkSession, base: str, out: str) -> None:
    write_partitioned(jobs.weekly_panel(spark, base), f"{out}/panel")


def write_feature_matrix(spark: SparkSession, base: str, out: str) -> None:
    write_partitioned(jobs.feature_matrix(spark, base), f"{out}/feature_matrix")


def write_planning_table(spark: SparkSession, base: str, out: str) -> None:
    """The planning table in its fixed column order, by ISO year."""
    write_partitioned(jobs.planning_table(spark, base), f"{out}/planning_table")


def write_model_planning_tables(spark: SparkSession, base: str, out: str) -> None:
    """The planning tables of the backtest and of the next 12 weeks, and the backtest's money at risk in total."""
    write_partitioned(jobs.backtest_planning_table(spark, base), f"{out}/backtest_planning")
    write_partitioned(jobs.forward_planning_table(spark, base), f"{out}/forward_planning")
    table = spark.read.parquet(f"{out}/backtest_planning")
    reporting.financial_totals(table).write.mode("overwrite").parquet(f"{out}/backtest_totals")


def write_production_forecast(spark: SparkSession, base: str, out: str) -> None:
    from weekcast.plans.forecasting import production_forecast
    write_partitioned(production_forecast(spark, base), f"{out}/production_forecast")


def write_reconciled_forecast(spark: SparkSession, base: str, out: str) -> None:
    """Reconciled forecasts per province and for the nation, with their accuracy before and after."""
    write_partitioned(jobs.reconciled_forecast(spark, base), f"{out}/reconciled_provinces")
    provinces = spark.read.parquet(f"{out}/reconciled_provinces")
    write_partitioned(provincial.reconciled_national(provinces), f"{out}/reconciled_national")
    jobs.reconciled_accuracy(spark, base).write.mode("overwrite").parquet(f"{out}/reconciled_accuracy")


def write_repaired_panel(spark: SparkSession, base: str, out: str) -> None:
    """The panel with repaired demand, and the repair's error on hidden weeks."""
    write_partitioned(jobs.repaired_demand(spark, base), f"{out}/repaired_panel")
    jobs.repair_error(spark, base).write.mode("overwrite").parquet(f"{out}/repair_error")


def write_sporadic_clusters(spark: SparkSession, base: str, out: str) -> None:
    """Groups of sporadic products, their size and mean profile, and the mean silhouette per number of groups."""
    st = Stages(spark, base)
    found, silhouettes = jobs.clustered_products(st)
    found.write.mode("overwrite").parquet(f"{out}/sporadic_clusters")
    clusters.cluster_profiles(spark.read.parquet(f"{out}/sporadic_clusters")).write.mode("overwrite").parquet(f"{out}/cluster_profiles")
    spark.createDataFrame(silhouettes, "k int, silhouette double").write.mode("overwrite").parquet(f"{out}/cluster_silhouettes")


WRITERS = [write_typed_lines, write_scoped_lines, write_panel, write_feature_matrix, write_planning_table]


def main(argv: list[str]) -> None:
    base, out = argv[1], argv[2]
    spark = build_session()
    for writer in WRITERS:
        writer(spark, base, out)
    counts = spark.read.parquet(f"{out}/planning_table").groupBy("iso_year").agg(F.count(F.lit(1)).alias("rows"))
    counts.show()


if __name__ == "__main__":
    main(sys.argv)
