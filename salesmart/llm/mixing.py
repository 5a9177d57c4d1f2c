"""Mix sources to target weights: how many words of each document the mix takes.

Documents are put in random but repeatable order by a hash of their id and
text.  Within each source, running word counts along that order show where the
source's budget ends: whole passes over the source first, then the documents
before the cut, then the words of the document at the cut that still fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def _size() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")


def _order_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target`` to its ``source_size``: shares by weight, none above its limit.

    Sources take the weights in turn, in order of their names, null last.
    What a source cannot take, being limited to ``max_repeats`` times its
    size, goes to the others by weight.  That ends at one common amount per
    unit of weight for all sources below their limits, which is found here
    directly by ranking sources by limit per weight.  One row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats))
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = (full_first.rowsBetween(Window.unboundedPreceding, -1), full_first.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ranked = limits.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    return ranked.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")
    )


def source_cuts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per source, its target and where in the random order its last, partial pass ends."""
    keyed = docs.select("source", _order_key(seed).alias("at"), _size().alias("size"))
    keyed = materialize(keyed.groupBy("source", "at").agg(F.sum("size").alias("words")), "mix-order")
    targets = source_targets(keyed.groupBy("source").agg(F.sum("words").alias("source_size")))
    size = F.nullif("source_size", F.lit(0))
    budget = F.round("target").cast("long")
    targets = targets.withColumn("passes", F.coalesce(F.floor(budget / size), F.lit(0))).withColumn(
        "rest", budget - F.col("passes") * F.col("source_size")
    )
    # The keys are uniform, so equal ranges of them are even pieces of a source, however large it is.
    ranged = keyed.withColumn("range", F.shiftright("at", 52))
    inside = Window.partitionBy("source", "range").orderBy("at")
    pieces = ranged.groupBy("source", "range").agg(F.sum("words").alias("piece"))
    along = Window.partitionBy("source").orderBy("range")
    offsets = pieces.select(
        F.col("source").alias("o_source"), F.col("range").alias("o_range"), (F.sum("piece").over(along) - F.col("piece")).alias("offset")
    )
    running = (
        ranged.withColumn("upto", F.sum("words").over(inside))
        .join(offsets, F.col("source").eqNullSafe(F.col("o_source")) & (F.col("range") == F.col("o_range")))
        .select(F.col("source").alias("c_source"), "at", "words", (F.col("offset") + F.col("upto")).alias("upto"))
    )
    crossing = (F.col("upto") - F.col("words") < F.col("rest")) & (F.col("upto") >= F.col("rest"))
    return targets.join(running, F.col("source").eqNullSafe(F.col("c_source")) & crossing, "left").select(
        "source",
        "source_size",
        "target",
        "passes",
        F.col("at").alias("cut_at"),
        "words",
        (F.col("rest") - (F.col("upto") - F.col("words"))).alias("cut_words"),
    )


def mix_sources(docs: DataFrame, carry: list[str], seed: int = 0) -> DataFrame:
    """Return ``carry`` with ``size``, ``source_size``, ``target`` and ``taken`` for every row.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted; over a source they add up to its target.  A null text has size 0,
    null sources form one source, and rows equal in id and text share evenly
    what the cut leaves them.  An empty table gives an empty result.
    """
    cuts = materialize(source_cuts(docs, seed), "mix-cuts").withColumnRenamed("source", "t_source")
    sized = docs.select(F.struct(*carry).alias("__row"), "source", _order_key(seed).alias("order_at"), _size().alias("size"))
    last_pass = (
        F.when(F.col("order_at") < F.col("cut_at"), F.col("size"))
        .when(F.col("order_at") == F.col("cut_at"), F.floor(F.col("size") * F.col("cut_words") / F.col("words")))
        .otherwise(0)
    )
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("t_source"))).select(
        "__row.*", "size", "source_size", "target", (F.col("passes") * F.col("size") + last_pass).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as :func:`mix_sources` takes it, with its own columns.

    The document at a source's cut comes last with only the words that fit;
    its white space is kept as it was.
    """
    mixed = mix_sources(docs.select(F.struct("*").alias("document"), "doc_id", "text", "source"), ["document"], seed)
    repeated = mixed.where("taken > 0").select(
        "document", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size")))).alias("copy"), "taken"
    )
    left = F.col("taken") - F.col("copy") * F.col("size")
    text = F.col("document.text")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    rest = F.element_at(F.split(text, r"[\x20\x09-\x0D]+", (left + lead + 1).cast("int")), -1)
    cut = F.when(left >= F.col("size"), text).otherwise(F.substring(text, F.lit(1), F.length(text) - F.length(rest)))
    return repeated.withColumn("document", F.col("document").withField("text", cut)).select("document.*")
