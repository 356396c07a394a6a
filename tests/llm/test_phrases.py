"""Collocations against a plain Python count."""

import random
import re
from collections import Counter

from weekcast.llm import phrases


def plain(rows, least=10, top=2000):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = {}
    for p, a in f.items():
        lang, w = p[0], p[1:]
        if len(w) < 2 or a < least:
            continue
        if any(100 * b >= 50 * a and b >= least and q[0] == lang and len(q) == 4 and w in (q[1:3], q[2:4]) for q, b in f.items() if len(w) == 2):
            continue
        score, _, l, r = min((10 ** 6 * a * a // (f[(lang, *w[:k])] * f[(lang, *w[k:])]), k, f[(lang, *w[:k])], f[(lang, *w[k:])]) for k in range(1, len(w)))
        out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return [(lang, i + 1, x[2].decode(), -x[1], x[3], x[4], n[lang], -x[0]) for lang, found in out.items() for i, x in enumerate(sorted(found)[:top])]


def sample():
    rng = random.Random(8)
    rows = [("en", None), (None, ""), ("en", " \t . ,"), ("en", "New  York\tCity " * 30)]
    for i in range(150):
        w = [rng.choice(["a", "B", "c", "é", "É", "d e", "\U0001f600", "new york", "Hong Kong Bay", "x.", "y\n", "z\x0b!"]) for _ in range(40)]
        rows.append((rng.choice(["en", "fr", None, "und"]), " ".join(w)))
    return rows + rows[:9]


def test_collocations_equal_plain_count(spark):
    rows = sample()
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "lang string, text string, rank int, phrase string")
    assert sorted(tuple(r) for r in phrases.collocations(docs).collect()) == sorted(plain(rows))
    assert sorted(tuple(r) for r in phrases.collocations(docs, top=3).collect()) == sorted(plain(rows, top=3))
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F
    a, l, r = 9_007_199_254_741, 9_107_199_254_747, 9_207_199_254_753
    got = spark.range(1).select(phrases.cut_score(F.lit(a), F.lit(l), F.lit(r))).first()[0]
    assert got == 10 ** 6 * a * a // (l * r)
