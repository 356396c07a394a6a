"""Small null-aware column helpers used across the library."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clip(c: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp that keeps nulls (``greatest``/``least`` would skip them)."""
    out = c
    if low is not None:
        out = F.greatest(out, F.lit(float(low)))
    if high is not None:
        out = F.least(out, F.lit(float(high)))
    return F.when(c.isNotNull(), out)


def _fold_table() -> dict[str, str]:
    """Every character outside ASCII whose NFKD form keeps ASCII characters, and those characters."""
    table = {}
    for code in range(0x80, sys.maxunicode + 1):
        kept = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if ord(c) < 128)
        if kept:
            table[chr(code)] = kept
    return table


_FOLD = _fold_table()
_SINGLE = {c: kept for c, kept in _FOLD.items() if len(kept) == 1}
_LONGER = sorted(set(_FOLD) - set(_SINGLE))


def fold_ascii(c: Column) -> Column:
    """NFKD-decompose and drop every non-ASCII character.

    Characters that leave one ASCII character are mapped by ``translate``, those
    that leave several ('½' -> '12', 'ﬁ' -> 'fi') one by one where a value has any;
    every other non-ASCII character (combining marks included) is then removed, so
    'MONTAÑA' -> 'MONTANA', 'Plástico' -> 'Plastico'.  Idempotent.
    """
    single = F.translate(c, "".join(_SINGLE), "".join(_SINGLE.values()))
    characters = F.regexp_extract_all(single, F.lit("(?s)."), F.lit(0))
    longer = F.map_from_arrays(F.split(F.lit("\n".join(_LONGER)), "\n"), F.split(F.lit("\n".join(_FOLD[x] for x in _LONGER)), "\n"))
    spelled = F.array_join(F.transform(characters, lambda x: F.coalesce(F.element_at(longer, x), x)), "")
    return F.regexp_replace(F.when(single.rlike(r"[^\x00-\x7F]"), spelled).otherwise(single), r"[^\x00-\x7F]", "")


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column whose expression runs once per row.

    Spark copies the expression of an ordinary column into every filter and column
    that uses it, which costs many times the work for long ones such as parsed
    texts.  It does not do so with what ``explode`` gives.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
