"""The conversation trie against a plain Python one, and the centroid sums against direct ones."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from weekcast.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, parent string"


def plain(rows):
    own = {}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    built = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        built[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members = {}
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    kids = {}
    for s in members:
        if s:
            kids.setdefault(s[:-1], []).append(s)
    leaves, saved = {}, {}
    for s in sorted(members, key=len, reverse=True):
        leaves[s] = sum(leaves[k] for k in kids.get(s, [])) or 1
        saved[s] = sum(saved[k] for k in kids.get(s, [])) + ((len(members[s]) - 1) * len(s[-1][1]) if s else 0)
    return sorted((min(m), len(s), min(members[s[:-1]]) if s else -1, len(m), len(kids.get(s, [])), leaves[s], saved[s],
                   hashlib.sha256(",".join(str(c) for c in sorted(c for c in m if built[c] == s)).encode()).hexdigest()) for s, m in members.items())


def sample():
    """Made-up turns: shared beginnings, copies, ties, nulls, one long conversation and missing first ones."""
    rng = random.Random(5)
    rows = [(None, 0, "user", "lost"), (700, None, None, None), (700, None, "user", "é\U0001f600"), (901, 0, "user", "alone"), (902, 0, "user", "")]
    for c in [*range(0, 160), *range(300, 340), 5000, 99_999]:
        rows += [(c, t, "user" if t % 2 == 0 else "assistant", rng.choice(["hi", "hello there", "", None])) for t in range(rng.randrange(1, 9))]
    rows += [(7, t, "user", "more") for t in range(100, 190)]
    rows += [(c, t, "user", f"turn {t}") for c in (8001, 8002, 8003) for t in range(9)]
    return [(*r, "x", "y") for r in rows + rows[:20]]


@pytest.mark.parametrize("piece, block", [(prefix_trie.PIECE_WEIGHT, prefix_trie.BLOCK_TURNS), (40, 16)])
def test_trie_equals_plain_one(spark, piece, block):
    rows = sample()
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), piece, block).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == plain(rows)


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_centroid_sums(shape):
    rng = np.random.default_rng(2)
    n = 500
    parent = {"chain": np.arange(n) - 1, "star": np.where(np.arange(n) > 0, 0, -1),
              "random": np.array([-1 if i % 97 == 0 else rng.integers(i // 97 * 97, i) for i in range(n)])}[shape]
    own = rng.integers(0, 9, (n, 2))
    weight, expected = np.ones(n, np.int64), own.copy()
    for i in range(n - 1, -1, -1):
        if parent[i] >= 0:
            weight[parent[i]] += weight[i]
            expected[parent[i]] += expected[i]
    assert np.array_equal(prefix_trie.forest_sums(parent, weight, own), expected)
