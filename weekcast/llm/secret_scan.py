"""Secrets in texts: known forms, and strings that look random.

Three patterns find assignments to password-like names, access keys and long
hexadecimal strings.  Beyond them, every run of 20 or more key characters that
mixes letters and digits is tested for randomness within the alphabet it seems
to use: chi-squared tests that all characters, and that capitals, small letters and
digits, are as frequent as the alphabet has them; a test that runs of one such
class are not too long; and the correlation of neighbours.  Together they give a
p-value, which is evenly spread for random strings and tiny for names and paths.

Short strings give weak tests and long ones strong ones, so the decision is made
per length class: the limit of the p-value rises until at most ``FALSE_SHARE`` of
the strings above it are ordinary.  How many there are random follows from the
upper half of the p-values, where ordinary strings are missing.  The limit is also
the share of random strings missed, so it stays within ``MISSED``.

All of it is column expressions; texts never leave the engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from weekcast.llm.columns import beside_others

KINDS = ["assign", "access", "hex", "random"]
FALSE_SHARE = 0.05
MISSED = (0.02, 0.1)
MASK = "[secret]"

# kind: pattern, a quick condition for it, group that must have the least length, least length
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", None, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", r"[0-9a-f]{24}", 0, 24),
    "random": (r"[A-Za-z0-9+/_=-]{20,}", r"[A-Za-z0-9+/_=-]{20}", 0, 20),
}
# characters of one class stand together
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# places of the last character of the first and of the second class
CLASS_ENDS = {"hex": (10, 16), "base32": (26, 32), "base36": (26, 36), "base64": (26, 52)}
SPAN = "array<struct<start:bigint,rank:int,end:bigint,found:string>>"
BINS_PER_DECADE = 20


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def spans_of(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a kind: start and end in code points, the kind's rank and the match."""
    pattern, quick, group, least = PATTERNS[kind]
    # each piece runs from the end of one match to the end of the next; \\G keeps the search from starting anywhere else
    pieces = F.regexp_extract_all(text, F.lit(rf"\G(?s).*?(?:{pattern})"), F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        found = F.regexp_extract(piece, pattern, 0)
        end = done["at"] + F.char_length(piece)
        span = F.struct((end - F.char_length(found)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), found.alias("found"))
        long_enough = F.char_length(F.regexp_extract(piece, pattern, group)) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(done["spans"], F.array(span).cast(SPAN))).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(quick or pattern), F.aggregate(pieces, start, add, lambda done: done["spans"])).otherwise(F.array().cast(SPAN))


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds z (formula 26.2.17 of Abramowitz and Stegun)."""
    def tail(z: Column) -> Column:
        t = 1 / (1 + 0.2316419 * F.abs(z))
        powers = F.aggregate(F.array(*(F.lit(c) for c in (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530))),
                             F.lit(0.0), lambda a, c: (a + c) * t)
        return F.exp(-z * z / 2) / 2.5066282746 * powers

    return bound(z, lambda z: F.greatest(F.when(z >= 0, tail(z)).otherwise(1 - tail(z)), F.lit(1e-300)))


def against_random(found: Column) -> Column:
    """p-value of the four tests together: small for strings that are not random."""
    def total(values: Column, of) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + of(x))

    def characters(bare: Column) -> Column:
        def one_case(small: str) -> Column:
            return bare.rlike(f"^[0-9{small}]+$|^[0-9{small.upper()}]+$")

        def kind(name: str) -> Column:
            ends = CLASS_ENDS[name]
            return F.struct(F.lit(ALPHABETS[name]).alias("a"), F.lit(float(ends[0])).alias("e1"), F.lit(float(ends[1])).alias("e2"))

        base32 = bare.rlike("^[A-Z2-7]+$")
        alphabet = F.when(one_case("a-f"), kind("hex")).when(base32, kind("base32")).when(one_case("a-z"), kind("base36")).otherwise(kind("base64"))
        folded = F.when(one_case("a-f") | (one_case("a-z") & ~base32), F.lower(bare)).otherwise(bare)
        return F.struct(F.regexp_extract_all(folded, F.lit("."), F.lit(0)).alias("c"), alphabet.alias("of"))

    def places(g: Column) -> Column:
        return F.struct(F.transform(g["c"], lambda c: F.position(c, g["of"]["a"]).cast("double")).alias("v"), g["of"]["e1"].alias("e1"), g["of"]["e2"].alias("e2"),
                        F.char_length(g["of"]["a"]).cast("double").alias("k"), F.size(g["c"]).cast("double").alias("n"))

    def sums(g: Column) -> Column:
        v, k, n = g["v"], g["k"], g["n"]
        pairs = F.zip_with(F.slice(v, F.lit(1), F.size(v) - 1), F.slice(v, F.lit(2), F.size(v) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

        def apart(p: Column) -> Column:
            return ((p["a"] > g["e1"]) != (p["b"] > g["e1"])) | ((p["a"] > g["e2"]) != (p["b"] > g["e2"]))

        return F.struct(
            k.alias("k"), n.alias("n"), (total(v, lambda x: x) / n).alias("mean"), total(v, lambda x: x * x).alias("squares"),
            total(F.sequence(F.lit(1), k.cast("int")), lambda i: F.pow(F.size(F.filter(v, lambda x: x == i)).cast("double"), F.lit(2.0))).alias("equal"),
            (g["e1"] / k).alias("s1"), ((g["e2"] - g["e1"]) / k).alias("s2"), (1 - g["e2"] / k).alias("s3"),
            total(v, lambda x: (x <= g["e1"]).cast("double")).alias("n1"), total(v, lambda x: (x > g["e2"]).cast("double")).alias("n3"),
            total(pairs, lambda p: apart(p).cast("double")).alias("changes"),
            total(pairs, lambda p: p["a"] * p["b"]).alias("products"), (v[0] + F.element_at(v, -1)).alias("ends"))

    def scores(g: Column) -> Column:
        k, n = g["k"], g["n"]
        shares = [g["s1"], g["s2"], g["s3"]]
        z_equal = (g["equal"] * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        chi = sum(F.coalesce(F.try_divide(F.pow(count - n * s, F.lit(2.0)), n * s), F.lit(0.0))
                  for count, s in zip([g["n1"], n - g["n1"] - g["n3"], g["n3"]], shares))
        classes = F.when(g["s3"] > 0, F.exp(-chi / 2)).otherwise(2 * upper_tail(F.sqrt(chi)))
        # neighbours are of one class with probability same; neighbouring pairs share a character
        same, cubes = sum(s * s for s in shares), sum(s * s * s for s in shares)
        z_runs = ((n - 1) * (1 - same) - g["changes"]) / F.sqrt((n - 1) * same * (1 - same) + 2 * (n - 2) * (cubes - same * same))
        spread = g["squares"] - n * g["mean"] * g["mean"]
        beside = g["products"] - g["mean"] * (2 * n * g["mean"] - g["ends"]) + (n - 1) * g["mean"] * g["mean"]
        z_serial = F.when(spread > 0, (beside / spread + 1 / n) * F.sqrt(n)).otherwise(9.0)
        least = F.least(upper_tail(z_equal), classes, upper_tail(z_runs), 2 * upper_tail(F.abs(z_serial)))
        return F.greatest(1 - F.pow(1 - F.least(least, F.lit(1.0)), F.lit(4.0)), F.lit(1e-15))

    value = F.translate(F.regexp_replace(found, "=+$", ""), "-_", "+/")
    for step in (characters, places, sums, scores):
        value = bound(value, step)
    return value


def length_class(found: Column) -> Column:
    """0 for 20 to 39 characters, then one more for each doubling, up to 6."""
    return F.least(F.floor(F.log2(F.char_length(found) / 20.0)), F.lit(6)).cast("int")


def with_spans(docs: DataFrame) -> DataFrame:
    """Adds ``_found``: ``base``, the spans of the known forms, and ``more``, other strings of letters and digits with their p-values."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    mixed = F.filter(spans_of(text, "random"), lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]"))

    def tested(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
                        length_class(s["found"]).alias("class"), against_random(s["found"]).alias("p"))

    def apart(f: Column) -> Column:
        new = F.filter(f["more"], lambda s: ~F.exists(f["base"], lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        return F.struct(f["base"].alias("base"), F.transform(new, tested).alias("more"))

    both = F.struct(F.concat(*(spans_of(text, kind) for kind in KINDS[:3])).alias("base"), mixed.alias("more"))
    return docs.withColumn("_found", bound(both, apart))


def random_limits(docs: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, float]:
    """Per length class the p-value above which strings count as random.

    Counts in narrow bins of the p-value are enough, so nothing is sorted as a whole.
    """
    tests = with_spans(docs.select("text")).select(F.explode("_found.more").alias("s")).select("s.class", "s.p")
    width = F.lit(float(BINS_PER_DECADE))
    bins = tests.groupBy("class", F.ceil(F.log10("p") * width).alias("bin")).agg(F.count("*").alias("n"), F.count_if(F.col("p") > 0.5).alias("upper"))
    own = Window.partitionBy("class")
    above = own.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (bins.withColumn("above", F.sum("n").over(above)).withColumn("random", 2 * F.sum("upper").over(own))
              .withColumn("p", F.pow(F.lit(10.0), F.col("bin") / width)))
    clean = F.col("above") - F.col("random") * (1 - F.col("p")) <= false_share * F.col("above")
    least, most = (F.lit(m) for m in MISSED)
    limit = F.least(F.greatest(F.min(F.when(clean & (F.col("p") >= least), F.col("p"))), least), most)
    return {r["class"]: r["limit"] for r in ranked.groupBy("class").agg(F.coalesce(limit, most).alias("limit")).collect()}


def scanned(docs: DataFrame) -> DataFrame:
    """Adds ``_spans``: every secret of a text by start, then kind."""
    limits = random_limits(docs)

    def plain(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"))

    def allowed(s: Column) -> Column:
        held = F.lit(0.0)
        for k, p in limits.items():
            held = F.when(s["class"] == k, F.lit(p)).otherwise(held)
        return s["p"] > held

    found = bound(F.col("_found"), lambda f: F.array_sort(F.concat(F.transform(f["base"], plain), F.transform(F.filter(f["more"], allowed), plain))))
    return with_spans(docs).withColumn("_spans", found).drop("_found")


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans) of every document.

    ``spans`` lists kind:start:end of all secrets by start, then kind, joined by
    commas; positions count code points and the end is exclusive.  ``base_sha256``
    is the SHA-256 of the same list without the random strings.  Null and empty
    texts have no secrets.  Repeated rows are scanned one by one, an empty table
    gives an empty result, and other columns are ignored.
    """
    names = F.array(*(F.lit(k) for k in KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("_spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")

    return scanned(docs.select("doc_id", "text")).select(
        "doc_id", *(count(k) for k in range(4)),
        F.sha2(joined(F.filter("_spans", lambda s: s["rank"] < 3)), 256).alias("base_sha256"), joined(F.col("_spans")).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``[secret]``; other columns unchanged, but ``n_chars`` counted anew.

    Overlapping secrets are replaced together.  Texts without secrets, null and empty
    ones included, stay as they are, and repeated rows stay repeated.  An empty table
    gives an empty result.
    """
    return beside_others(docs, ["text", "n_chars"], _masked)


def _masked(docs: DataFrame) -> DataFrame:
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        before = F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["out"], before, F.lit(MASK))).otherwise(done["out"]).alias("out"))

    masked = F.aggregate("_spans", start, add, lambda done: F.concat(done["out"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.lit(2 ** 31 - 1))))
    out = scanned(docs).withColumn("text", F.when(F.size("_spans") > 0, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("_spans") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out
