"""Mixing of sources to target weights by weighted sampling without replacement.

Every document gets a key u^(1/w), with u uniform from a hash of its id and w the
quality weight of its text (Efraimidis and Spirakis).  Taking documents by falling
key until a budget of words is spent is a weighted sample; a document that does not
fit into what is left is skipped.  A source whose target
exceeds its size is taken completely as often as it fits, and the sample fills the rest.

The running sums that end at a budget never need a whole source in one task: sums of
narrow key ranges find the range in which the budget ends, and only that range
is put in order.  How many documents have each weight tells how many to expect above a
key, so all ranges hold about equally many.  All of it is column expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from weekcast.llm.columns import beside_others
from weekcast.llm.graph import checkpointed, small_side

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2
ROWS_PER_RANGE = 4096
WEIGHT_LEVELS = 10
BROADCAST_SOURCES = 100_000
SEED = 11


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1, in tenths: falls with the share of characters other than letters, digits, white space and common punctuation."""
    odd = F.char_length(text) - F.char_length(F.translate(text, "#$%&*|!<>{}[]\\^~=+_@", ""))
    return F.greatest(F.lit(1), F.ceil(WEIGHT_LEVELS * (1 - 4 * odd / F.greatest(F.char_length(text), F.lit(1))))) / WEIGHT_LEVELS


def sized(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``_source`` (never null), ``_size`` (words), ``_weight`` and ``_key`` (larger is taken earlier)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11).cast("double") + 0.5) / float(1 << 53)
    return (docs.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
            .withColumn("_size", F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
            .withColumn("_weight", quality_weight(text)).withColumn("_key", F.pow(uniform, 1 / F.col("_weight"))))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_EPOCHS) -> DataFrame:
    """(_source, source_size, target) from one row per source.

    Sources by name, null last, have the repeating ``weights`` and split ``share`` times
    all words by them.  A target stops at ``most`` times its source's size, and the
    others share what is left by weight, until none is above.
    """
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.row_number().over(
        Window.orderBy((F.col("_source") == "").cast("int"), "_source")) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("w", weight).withColumn("cap", F.col("source_size") * float(most))
    # by cap per weight: the sources that stop at their cap come first
    order = Window.orderBy(F.col("cap") / F.col("w"), "_source")
    rows = rows.withColumn("budget", share * F.sum("source_size").over(Window.partitionBy()))
    rows = (rows.withColumn("place", F.row_number().over(order))
            .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
                        / F.sum("w").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))))
    free = F.min(F.when(F.col("level") * F.col("w") < F.col("cap"), F.col("place"))).over(Window.partitionBy())
    rows = rows.withColumn("free", free)
    level = F.max(F.when(F.col("place") == F.col("free"), F.col("level"))).over(Window.partitionBy())
    return rows.withColumn("target", F.when(F.col("place") >= F.col("free"), level * F.col("w")).otherwise(F.col("cap"))).select(
        "_source", "source_size", "target")


def sampling_limits(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: epochs, and the last key and doc_id that the sample takes.

    ``rows`` has _source, doc_id, _size, _weight and _key.  ``stop`` is the first
    document that would exceed the budget.  ``extra`` are later documents: all that still
    fit, in order, and then the smallest of the others if it brings the source closer to its target.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    levels = [k / WEIGHT_LEVELS for k in range(1, WEIGHT_LEVELS + 1)]
    counts = rows.groupBy("_source").agg(F.array(*(F.count_if(F.abs(F.col("_weight") - w) < 0.01) for w in levels)).alias("n"))
    goal = checkpointed(targets.join(counts, "_source").withColumn("epochs", epochs)
                        .withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size")))
    # a document of weight w has a larger key than this one with the probability 1 - key^w
    above = sum(F.col("n")[k] * (1 - F.pow("_key", F.lit(w))) for k, w in enumerate(levels))
    ranged = rows.join(small_side(goal.select("_source", "n", "left"), BROADCAST_SOURCES), "_source").withColumn("range", F.floor(above / ROWS_PER_RANGE)).drop("n")
    sums = ranged.groupBy("_source", "left", "range").agg(F.sum("_size").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("_source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = checkpointed(sums.withColumn("before", before).where(
        (F.col("before") <= F.col("left")) & (F.col("before") + F.col("words") > F.col("left"))).select("_source", "range", "before"))
    order = Window.partitionBy("_source").orderBy(F.desc("_key"), "doc_id")
    ending = (ranged.join(small_side(last, BROADCAST_SOURCES), ["_source", "range"]).withColumn("sum", F.col("before") + F.sum("_size").over(order))
              .withColumn("place", F.struct((-F.col("_key")).alias("k"), F.col("doc_id").alias("id"))))
    stop = ending.where(F.col("sum") > F.col("left")).groupBy("_source").agg(F.min("place").alias("stop"))
    spent = ending.groupBy("_source").agg(F.max(F.when(F.col("sum") <= F.col("left"), F.col("sum"))).alias("sum"), F.min("before").alias("before"))
    limits = stop.join(spent, "_source").select("_source", "stop", F.coalesce("sum", "before").alias("spent"))
    limits = checkpointed(goal.select("_source", "source_size", "target", "epochs", "left").join(limits, "_source", "left"))
    stops = limits.where("stop is not null").select("_source", "stop", (F.col("left") - F.col("spent")).alias("gap"))
    # rows that repeat an id and its size are taken together
    later = checkpointed(ranged.join(small_side(stops, BROADCAST_SOURCES), "_source").withColumn("place", _place())
                         .where((F.struct("place.k", "place.id") >= F.col("stop")) & (F.col("_size") > 0) & (F.col("_size") < 2 * F.col("gap")))
                         .groupBy("_source", "gap", "range", "place").agg(F.sum("_size").alias("words")))
    filled = checkpointed(_filled(later.where("words <= gap")))
    rest = (later.join(small_side(filled, BROADCAST_SOURCES), "_source", "left").withColumn("gap", F.coalesce("open", "gap"))
            .where((F.abs(F.col("words") - F.col("gap")) < F.col("gap")) & ~F.coalesce(F.array_contains("fitting", F.col("place")), F.lit(False))))
    closest = rest.groupBy("_source").agg(F.array(F.min_by("place", F.struct("words", "place"))).alias("closest"))
    none = F.array().cast(later.select(F.array("place")).schema[0].dataType)
    return checkpointed(limits.join(filled, "_source", "left").join(closest, "_source", "left").withColumn(
        "extra", F.concat(F.coalesce("fitting", none), F.coalesce("closest", none))).drop("fitting", "closest", "open"))


def _place() -> Column:
    """Orders documents by falling key."""
    return F.struct((-F.col("_key")).alias("k"), F.col("doc_id").alias("id"), F.col("_size").alias("size"))


def _filled(later: DataFrame) -> DataFrame:
    """(_source, fitting, open): the places taken if each document that fits into the rest of the gap is taken, and what stays open.

    Once a document does not fit, no later one of its size does.  So of each size only the
    first can be taken, as many as fill the gap, and only these are put in order.
    """
    order = Window.partitionBy("_source", "words").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    reach = checkpointed(later.groupBy("_source", "gap", "words", "range").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0)))
                         .where((F.col("before") + 1) * F.col("words") <= F.col("gap")).groupBy("_source", "words").agg(F.max("range").alias("reach")))
    first = (later.join(small_side(reach), ["_source", "words"]).where("range <= reach")
             .groupBy("_source", "gap").agg(F.sort_array(F.collect_list(F.struct("place", "words"))).alias("docs")))
    start = F.struct(F.col("gap").alias("open"), F.slice("docs.place", 1, 0).alias("fitting"))
    taken = F.aggregate("docs", start, lambda state, doc: F.when(doc["words"] <= state["open"], F.struct(
        (state["open"] - doc["words"]).alias("open"), F.concat(state["fitting"], F.array(doc["place"])).alias("fitting"))).otherwise(state))
    return first.select("_source", taken.alias("taken")).select("_source", "taken.fitting", "taken.open")


def takes(limits: DataFrame, rows: DataFrame) -> DataFrame:
    """Adds ``_copies`` to rows with _source, _key and doc_id: how often the mix takes them."""
    before = F.struct((-F.col("_key")).alias("k"), F.col("doc_id").alias("id")) < F.col("stop")
    # without a stop the epochs meet the target
    sampled = F.coalesce(before | F.array_contains("extra", _place()), F.lit(False))
    return rows.join(small_side(limits, BROADCAST_SOURCES), "_source").withColumn("_copies", F.col("epochs") + sampled.cast("long"))


def mix_plan(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document; sizes in words.

    ``taken`` counts the words that the mix takes of a document, repeats included: a
    multiple of its size, at most twice.  Null and empty texts have size 0 and give
    nothing; rows without a source are one source.  Rows that repeat a doc_id share
    its key.  An empty table gives an empty result; other columns are ignored.
    Runs on the same rows give the same mix.
    """
    rows = checkpointed(sized(docs.select("doc_id", "text", "source")).select("doc_id", "_source", "_size", "_weight", "_key"))
    sizes = rows.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    return takes(sampling_limits(rows, source_targets(sizes)), rows).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_copies") * F.col("_size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken; columns unchanged, whatever the others are called.

    Null and empty texts are never taken; rows without a source are one source.  Rows
    that repeat a doc_id are taken together.  An empty table gives an empty result.
    """
    rows = checkpointed(sized(docs.select("doc_id", "text", "source")).select("doc_id", "_source", "_size", "_weight", "_key"))
    limits = sampling_limits(rows, source_targets(rows.groupBy("_source").agg(F.sum("_size").alias("source_size"))))
    return beside_others(docs, ["doc_id", "text", "source"], lambda d: takes(limits, sized(d)).where("_copies > 0 and _size > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
