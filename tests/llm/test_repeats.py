"""Repeated passages against a plain Python count of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from weekcast.llm import repeats

SCHEMA = "doc_id long, text string, group string, n string"


def plain(rows, length=35):
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    seen = Counter(tuple(w[i:i + length]) for _, w in texts for i in range(len(w) - length + 1))
    out = []
    for i, w in texts:
        gone = set()
        for s in range(len(w) - length + 1):
            if seen[tuple(w[s:s + length])] > 1:
                gone.update(range(s, s + length))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((-1 if i is None else i, len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    return sorted(out)


def sample():
    """Made-up texts with shared passages in different surroundings, copies, loops and odd rows."""
    rng = random.Random(6)

    def some(n):
        return [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40)) for _ in range(n)]

    passages = [some(n) for n in (12, 30, 34, 35, 36, 50, 70, 200)]
    texts = [None, "", " \t\n", "one", " ".join(["again"] * 90), " ".join(["to", "and", "fro"] * 25), "É\x0bé\x0c" * 40]
    for _ in range(60):
        w = some(rng.randrange(0, 60))
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            cut = rng.randrange(len(p) // 3 + 1)
            w += p[cut:] + some(rng.randrange(0, 50))
        texts.append(rng.choice([" ", "\n", "  "]).join(w))
    texts += ["Upper " + texts[20], texts[20].upper(), texts[9]]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[12], rows[13], (12, texts[14], "x", "y"), (None, texts[15], "x", "y"), (None, "lost", "x", "y")]


@pytest.mark.parametrize("shard", [repeats.SHARD_STRETCHES, 8, 1])
def test_repeats_equal_plain_count(spark, shard):
    rows = sample()
    got = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA), shard_stretches=shard).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == plain(rows)


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_counts_occurrences():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 5, 700), 0)
    index = repeats.FmIndex(text, 12)
    joined = "".join(map(str, text))
    for n in range(1, 9):
        for at in range(0, 600, 37):
            low, high = np.array([0]), np.array([index.size])
            for symbol in text[at:at + n][::-1]:
                low, high = index.extend(low, np.array([symbol])), index.extend(high, np.array([symbol]))
            assert high[0] - low[0] == sum(joined.startswith(joined[at:at + n], i) for i in range(701))


def test_tables_that_grow_with_the_texts_are_not_broadcast(spark, capsys):
    rows = [(i, r[1]) for i, r in enumerate(sample())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "coalesce(text, '') as text").selectExpr("*", "xxhash64(text) as print")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        repeats.repeated_ranges(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    # the few groups with very many stretches may be
    assert joins and all("LeftAnti" in line or "LeftSemi" in line for line in joins if "Broadcast" in line)
