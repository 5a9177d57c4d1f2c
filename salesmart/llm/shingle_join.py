"""Documents whose sets of five-word shingles are similar, by a grouped prefix join.

Two sets link if what they share is at least 0.8 of what they hold together.
Of a linked set at most a fifth is missing in its partner.  So a set with more
shingles than that which nobody else has links with none, and the first count
leaves only sets with partners in sight.  Their shingles are put in one order,
rare ones first: two linked sets then share one near the front of both, in the
prefix.  Sets of equal size and equal shared prefix form a group, and groups
meet by the shingles of their prefixes.

Only who is connected with whom is asked for, so a large group of near copies
needs no comparison of all its pairs.  Every shingle first names one set that
all others with it are compared with, and then another set of the largest
component.  What is left are pairs of sets that are
not connected yet and could still link; all of these are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.storage import materialize

SHINGLE = 5
#: Two sets link from this similarity on, in percent.
PERCENT = 80
#: The share of all shingles that the first count looks at, taken by hash: well over the fifth that a linked set may have of its own.
COUNTED = 0.3
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Remembers the hash of every word it was asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct shingles of a text as 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    if not width:
        return np.empty(0, np.int64)
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = (found ^ values[i : i + len(found)]) * MIX
        found ^= found >> np.uint64(29)
    return np.unique(found.view(np.int64))


def _sets(batches: Iterator[pd.DataFrame], share: float) -> Iterator[pd.DataFrame]:
    """Each text's set: an id that equal sets share, its size, and the ``share`` of its shingles lowest by hash."""
    hashes = WordHashes()
    below = -(2**63) + int(share * 2**64)
    for batch in batches:
        for low in range(0, len(batch), 500):
            part = batch.iloc[low : low + 500]
            sets = [shingle_set(text, hashes) for text in part["text"]]
            yield pd.DataFrame(
                {
                    "doc": part["doc"],
                    "node": np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64),
                    "size": [len(s) for s in sets],
                    "shingles": [s[: np.searchsorted(s, below)] if share < 1 else s for s in sets],
                }
            )


def _shingle_sets(texts: DataFrame, share: float) -> DataFrame:
    return texts.mapInPandas(lambda batches: _sets(batches, share), "doc struct<id: long, hash: long>, node long, size int, shingles array<long>")


def _enough(shared: Column, a: Column, b: Column) -> Column:
    """Whether so many shared shingles make sets of two sizes similar."""
    return shared * (100 + PERCENT) >= (a + b) * PERCENT


def _with_partners(sets: DataFrame) -> DataFrame:
    """``node`` and ``size`` of the sets that do not hold too many shingles of their own to link."""
    counted = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    alone = counted.where("node = last").groupBy("node").agg(F.count("*").alias("alone"))
    sizes = sets.where("size > 0").groupBy("node").agg(F.first("size").alias("size"))
    return sizes.join(alone, "node", "left").where(F.coalesce("alone", F.lit(0)) * 100 <= F.col("size") * (100 - PERCENT)).select("node", "size")


def _prefixes(sets: DataFrame) -> DataFrame:
    """The shared shingles in each set's prefix, with the number of shingles from there to the end of the set."""
    each = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    holders = each.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = each.join(holders, "shingle")
    from_end = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("shingle")))
    return shared.withColumn("rest", from_end).where(F.col("rest") * 100 >= F.col("size") * PERCENT)


def _grouped(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of sets with equal size and prefix: their shingles, and their members."""
    keys = F.sort_array(F.collect_list(F.struct("rest", "shingle", "holders")))
    members = prefixes.groupBy("node", "size").agg(keys.alias("keys"))
    signature = F.xxhash64("size", "keys").alias("group")
    members = materialize(members.select("node", "size", signature, "keys"), "prefix-groups")
    groups = members.groupBy("group").agg(F.first("size").alias("size"), F.min("node").alias("head"), F.first("keys").alias("keys"))
    return groups.select("group", "size", "head", F.inline("keys")), members.select("group", "node")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar."""
    a, b = (sets.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(b, "b").join(a, "a").where(_enough(shared, F.col("size_a"), F.col("size_b"))).select("a", "b")


def _stars(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Every set with the one that its group or a shingle of its prefix names."""
    # The group with the most common prefix is the most typical one: it goes first everywhere.
    typical = F.struct((-F.sum("holders").over(Window.partitionBy("group"))).alias("common"), "head", "size", "rest")
    named = postings.withColumn("typical", typical)
    first = named.groupBy("shingle").agg(F.min("typical").alias("first"))
    met = named.join(first, "shingle").where("head <> first.head")
    met = met.where(_enough(F.least("rest", "first.rest"), F.col("size"), F.col("first.size")))
    heads = postings.select("group", "head").distinct()
    inside = members.join(heads, "group").where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b"))
    return met.select(F.col("first.head").alias("a"), F.col("head").alias("b")).unionAll(inside).distinct()


def _open_rows(postings: DataFrame, parts: DataFrame) -> DataFrame:
    """The prefixes' shingles that several components hold, each with the largest of them as ``main``."""
    # A group takes part once for each component that its members are in.
    rows = postings.join(parts.select("group", "label", "one"), "group").select("shingle", "group", "label", "one", "size", "rest")
    counts = rows.groupBy("shingle", "label").agg(F.count("*").alias("n"))
    main = counts.groupBy("shingle").agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.count("*").alias("labels")).where("labels > 1")
    return materialize(rows.join(main.drop("labels"), "shingle"), "open-postings")


def _parts(members: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    parts = labelled.groupBy("group", "label").agg(F.collect_list("node").alias("nodes"), F.min("node").alias("one"))
    return materialize(parts, "group-parts")


def _one_more_each(rows: DataFrame) -> DataFrame:
    """Each set outside of a shingle's largest component with one set of that component, another one for every shingle."""
    chance = F.struct(F.xxhash64("one", "shingle").alias("chance"), "one", "size", "rest")
    picked = rows.where("label = main").groupBy("shingle").agg(F.min(chance).alias("picked"))
    fits = _enough(F.least("rest", "picked.rest"), F.col("size"), F.col("picked.size"))
    met = rows.where("label <> main").join(picked, "shingle").where(fits)
    return met.select(F.col("picked.one").alias("a"), F.col("one").alias("b")).distinct()


def _left_over(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """All pairs that can still link and are not connected yet."""
    # Rows outside of the shingle's largest component meet all others, so that component never meets itself.
    x, y = rows.where("label <> main").alias("x"), rows.alias("y")
    fits = _enough(F.least("x.rest", "y.rest"), F.col("x.size"), F.col("y.size"))
    meet = x.join(y, F.expr("x.shingle = y.shingle and x.label <> y.label and (y.label = y.main or x.label < y.label)") & fits)
    columns = [F.col(f"{side}.{name}").alias(f"{name}_{side}") for side in "xy" for name in ("group", "label")]
    meet = meet.select(*columns).distinct()
    for side in "xy":
        meet = meet.join(parts.select(*[F.col(name).alias(f"{name}_{side}") for name in ("group", "label", "nodes")]), [f"group_{side}", f"label_{side}"])
    expanded = meet.select(F.explode("nodes_x").alias("a"), "nodes_y").select("a", F.explode("nodes_y").alias("b"))
    inside = parts.alias("x").join(parts.alias("y"), F.expr("x.group = y.group and x.label < y.label"))
    inside = inside.select(F.explode("x.nodes").alias("a"), F.col("y.nodes").alias("n")).select("a", F.explode("n").alias("b"))
    return expanded.unionAll(inside).distinct()


def link_sets(sets: DataFrame) -> DataFrame:
    """Connected components of the distinct ``sets`` (``node``, ``size``, ``shingles``); those without links are not listed."""
    postings, members = _grouped(_prefixes(sets))
    postings = materialize(postings, "prefix-postings")
    links = materialize(_verified(_stars(postings, members), sets), "star-links")
    parts = _parts(members, connected_components(links))
    # Most sets that can join a large component do so at one of these few pairs.
    more = _verified(_one_more_each(_open_rows(postings, parts)), sets)
    links = materialize(links.unionAll(more), "more-links")
    parts = _parts(members, connected_components(links))
    rows = _open_rows(postings, parts)
    rest = materialize(_verified(_left_over(rows, parts), sets), "other-links")
    return connected_components(links.unionAll(rest))


def link_documents(docs: DataFrame) -> DataFrame:
    """The component of every row of ``docs`` under links of similar shingle sets.

    Returns ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id`` (the smallest ``doc_id`` it is connected with, itself
    included).  A text of fewer than five words has all of them as its one
    shingle.  A null, empty or blank text has none and links with nothing, not
    even its like.  Rows with equal texts are linked, whatever their ids; a null
    id is never the smallest while another is there.  An empty table gives an
    empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("hash")).alias("doc"), text.alias("text"))
    some = materialize(_shingle_sets(texts, COUNTED), "counted-shingles")
    near = _with_partners(some)
    first = some.join(near, "node", "left_semi").groupBy("node").agg(F.min("doc").alias("doc")).select("doc")
    # Written first, so that Spark knows its size and leaves the texts where they are if it is small.
    first = materialize(first, "texts-with-partners")
    whole = texts.join(first, "doc", "left_semi").dropDuplicates(["doc"])
    sets = materialize(_shingle_sets(whole, 1).select("node", "size", "shingles"), "shingle-sets")
    labels = link_sets(sets)
    placed = some.select("doc.id", "node", "size").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    placed = materialize(placed.select("id", "size", "label"), "components")
    smallest = placed.where("size > 0").groupBy("label").agg(F.min("id").alias("smallest"))
    found = placed.join(smallest, "label", "left")
    return found.select(
        F.col("id").alias("doc_id"), F.col("size").cast("long").alias("n_shingles"), F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id")
    )
