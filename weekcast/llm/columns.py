"""Operators on tables whose other columns may have any name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def beside_others(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work``, which keeps all columns, while those not ``used`` have neutral names; then all names are back, in their order."""
    neutral = [c if c in used else f"other_{i}" for i, c in enumerate(docs.columns)]
    return work(docs.toDF(*neutral)).select(*neutral).toDF(*docs.columns)
