"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A document is the sequence of its five-word shingles.  One sketch takes the
six shingles with the smallest hashes, repeats told apart by their occurrence
number, and keeps them in text order, so two documents share a sketch when
they share the shingles and their order.  Documents that share any of many
sketches are candidates, as are short ones that differ by one shingle.  An alignment of the two shingle sequences decides:
they are near duplicates if the shingles matched in order make up at least
0.8 of all shingles of the two.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.storage import materialize

SHINGLE = 5
SIMILARITY = 0.8
MINIMA = 6
SKETCHES = 48
#: Near duplicates of up to so many shingles are equal once each has lost one shingle at most.
SHORT = 9
#: Shingles that two near duplicates match, as a share of all shingles of the two.
MATCHED = SIMILARITY / (1 + SIMILARITY)
#: Buckets of leftover texts up to this size compare all their pairs.  Larger ones take a leader again,
#: unless all pairs of all buckets are at most twice the texts that were compared with a first leader.
FEW = 32
SEEDS = np.random.default_rng(7).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Which characters are white space; none is beyond the last of these.
SPACES = np.array([chr(code).isspace() for code in range(0x3002)])
#: Texts hashed at once.
TOGETHER = 50


class WordHashes:
    """32-bit hashes of words in lower case, split at white space; many texts are hashed at once."""

    def of(self, text: str) -> np.ndarray:
        return self.of_all([text])[0]

    def of_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The hashes of each text's words, from running sums over the characters of all texts."""
        texts = [text.lower() for text in texts]
        codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        space = SPACES[np.minimum(codes, len(SPACES) - 1)]
        edges = np.flatnonzero(space[1:] != space[:-1])
        before, last = edges[::2], edges[1::2]
        power = np.cumprod(np.full(len(codes), MIX))
        total = np.cumsum((codes + np.uint32(1)) * power)
        value = (total[last] - total[before]) * power[len(codes) - 1 - before]
        value *= np.uint64(pow(int(MIX), -len(codes), 1 << 64))  # a word's hash does not depend on its place
        value ^= value >> np.uint64(32)
        value *= MIX
        ends = np.cumsum([len(text) + 1 for text in texts])
        return np.split((value >> np.uint64(32)).astype(np.uint32), np.searchsorted(before, ends[:-1]))


def shingles(words: np.ndarray) -> np.ndarray:
    """64-bit hashes of all runs of five words; a shorter text is one shingle, an empty one none."""
    words = words.astype(np.uint64)
    width = min(SHINGLE, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    value = np.full(count, width, np.uint64)
    for i in range(width):
        value = (value ^ words[i : i + count]) * MIX
        value ^= value >> np.uint64(29)
    return value


def _occurrence_labelled(values: np.ndarray) -> np.ndarray:
    """Tell repeats apart: the k-th occurrence of a shingle becomes a shingle of its own."""
    ranked = np.sort(values)
    if (ranked[1:] != ranked[:-1]).all():
        return values
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    occurrence = np.arange(len(values)) - np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
    labelled = np.empty_like(values)
    labelled[order] = ranked + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return labelled


def _in_order(start: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One hash for each row of shingles, which depends on their order."""
    value = start
    for i in range(rows.shape[1]):
        value = (value ^ rows[:, i]) * MIX
        value ^= value >> np.uint64(31)
    return value.view(np.int64)


def short_keys(values: np.ndarray) -> np.ndarray:
    """Keys of a short shingle sequence, whole and without each shingle; none for a long one.

    Sketches may miss short texts, since one more shingle changes many or all
    of them.  Two near duplicates of up to ``SHORT`` shingles always share one
    of these keys.
    """
    size = len(values)
    if not 4 <= size <= SHORT:
        return np.empty(0, np.int64)
    less = np.stack([np.delete(values, i) for i in range(size)])
    return np.r_[_in_order(np.full(1, SKETCHES + size, np.uint64), values[None]), _in_order(np.full(size, SKETCHES + size - 1, np.uint64), less)]


def sketches(values: np.ndarray) -> np.ndarray:
    """One hash per sketch of a non-empty shingle sequence."""
    labelled = _occurrence_labelled(values)
    keep = min(MINIMA, len(labelled))
    place = np.uint64((1 << len(labelled).bit_length()) - 1)
    rows = max(1, (1 << 20) // len(labelled))
    found = []
    for low in range(0, SKETCHES, rows):
        scores = labelled * SEEDS[low : low + rows, None]
        scores &= ~place  # the lowest bits hold the place, so that the smallest values name theirs
        scores |= np.arange(len(labelled), dtype=np.uint64)
        places = np.sort(np.partition(scores, keep - 1, axis=1)[:, :keep] & place, axis=1)
        found.append(labelled[places.astype(np.int64)])
    return _in_order(np.arange(SKETCHES, dtype=np.uint64), np.concatenate(found))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles matched in order, divided by all shingles of the two; 0 where that is below ``least``.

    The alignment is a bit-parallel longest common subsequence.  At the least
    similarity only so many shingles may go unmatched, and a match cannot
    shift further than that, which gives the width of the band.
    """
    total = len(a) + len(b)
    needed = least / (1 + least) * total
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    band = int(total - 2 * needed) + 1
    differ = np.flatnonzero(a[: len(b)] != b[: len(a)])
    head = int(differ[0]) if len(differ) else min(len(a), len(b))
    a, b = a[head:], b[head:]
    differ = np.flatnonzero(a[::-1][: len(b)] != b[::-1][: len(a)])
    tail = int(differ[0]) if len(differ) else min(len(a), len(b))
    a, b = a[: len(a) - tail].tolist(), b[: len(b) - tail].tolist()
    if head + tail + (Counter(a) & Counter(b)).total() < needed - 1e-9:
        return 0.0
    places = defaultdict(list)
    for j, shingle in enumerate(b):
        places[shingle].append(j)
    full = free = (1 << len(b)) - 1
    for i, shingle in enumerate(a):
        match = 0
        for j in places.get(shingle, ()):
            if abs(i - j) <= band:
                match |= 1 << j
        if match:
            taken = free & match
            free = ((free + taken) | (free - taken)) & full
    matched = head + tail + len(b) - free.bit_count()
    similarity = matched / (total - matched) if total else 1.0
    return similarity if similarity >= least - 1e-9 else 0.0


def _sketch_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        for low in range(0, len(batch), TOGETHER):
            part = batch.iloc[low : low + TOGETHER]
            values = [shingles(words) for words in hashes.of_all(part["text"].tolist())]
            yield pd.DataFrame(
                {
                    "node": part["node"].to_numpy(),
                    "size": [len(v) for v in values],
                    "sketches": [np.r_[sketches(v), short_keys(v)] if len(v) else np.empty(0, np.int64) for v in values],
                }
            )


def _hash_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        for low in range(0, len(batch), TOGETHER):
            part = batch.iloc[low : low + TOGETHER]
            yield pd.DataFrame({"node": part["node"], "words": [words.tobytes() for words in hashes.of_all(part["text"].tolist())]})


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept = [
            aligned_similarity(shingles(np.frombuffer(a, np.uint32)), shingles(np.frombuffer(b, np.uint32))) > 0
            for a, b in zip(batch["words_a"], batch["words_b"])
        ]
        yield batch.loc[kept, ["a", "b"]]


def _with_words(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` of nodes ``a`` and ``b`` with the words of both."""
    a, b = (texts.select(F.col("node").alias(x), F.col("words").alias(f"words_{x}")) for x in "ab")
    return pairs.join(b, "b").join(a, "a")


def _beyond_leader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each text ``b`` has beyond its leader ``a``, and what a near duplicate of it must share.

    Two texts that match in ``m`` shingles share at least ``m`` minus those
    that ``b`` has in common with the leader outside of it: ``tried`` of its
    own shingles, whichever they are, always hold one of them.  A pair may do
    without only if the leader covers both, which bounds the size of the other
    text by ``reach``; ``lengths`` are the size classes to look in.
    """
    for batch in batches:
        rows = []
        for a, b, shortest in zip(batch["words_a"], batch["words_b"], batch["shortest"]):
            leader, text = (_occurrence_labelled(shingles(np.frombuffer(x, np.uint32))) for x in (a, b))
            own = text[~np.isin(text, leader)]
            size, common = len(text), len(text) - len(own)
            least = max(shortest, SIMILARITY * size)
            must_share = max(1, math.ceil(MATCHED * (size + least) - common - 1e-9))
            reach = common / MATCHED - size + 1e-6
            lengths = range(_length_class(least), _length_class(min(size, reach)) + 1) if reach >= least else ()
            rows.append((own.view(np.int64), len(own) - must_share + 1, reach, np.array(lengths, np.int64)))
        found = pd.DataFrame(rows, columns=["own", "tried", "reach", "lengths"], index=batch.index)
        yield pd.concat([batch.drop(columns=["words_a", "words_b", "shortest"]), found], axis=1)


def _length_class(size: float) -> int:
    return int(math.log(max(size, 1)) * 100)


def _leftover(led: DataFrame, labels: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the comparison with leaders leaves to compare, as buckets and as pairs.

    ``led`` holds each ``leader`` with the texts compared with it.  Two of them
    that are not linked yet can be near duplicates only if they share shingles
    that the leader lacks, or if it covers both.  Their rarest own shingles
    make the new buckets.  Texts with the same first leader meet only there.
    """
    known = labels.withColumnRenamed("node", "b")
    led = led.select(F.col("leader.node").alias("a"), F.col("text.node").alias("b"), "leader", "text.fullness", "text.size")
    led = led.withColumn("first", F.min("leader").over(Window.partitionBy("b"))["node"]).drop("leader")
    led = led.join(known, "b", "left").withColumn("label", F.coalesce("label", "b"))
    groups = led.groupBy("a").agg(
        F.min("size").alias("shortest"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("label", "first") for f in (F.min, F.max)]
    )
    groups = groups.where("min_label < max_label and (min_first < max_first or min_first = a)").select("a", "shortest")
    schema = "a long, b long, fullness long, size int, first long, label long, own array<long>, tried int, reach double, lengths array<long>"
    open_texts = _with_words(led.join(groups, "a"), words).select("a", "b", "fullness", "size", "first", "label", "shortest", "words_a", "words_b")
    beyond = materialize(open_texts.mapInPandas(_beyond_leader, schema), "beyond-leaders")

    own = beyond.where("tried > 0").select("a", "b", "fullness", "size", "first", "label", "tried", F.explode("own").alias("shingle"))
    holders = own.groupBy("a", "shingle").agg(F.count("*").alias("holders"))
    rarest = F.row_number().over(Window.partitionBy("a", "b").orderBy("holders", "shingle"))
    buckets = own.join(holders, ["a", "shingle"]).withColumn("place", rarest).where("place <= tried and holders > 1")
    text = F.struct("fullness", F.col("b").alias("node"), "size")
    buckets = buckets.select(F.xxhash64("a", "shingle").alias("bucket"), text.alias("text"), "label", F.col("a").alias("under"), "first")

    covered = beyond.select("a", "b", "size", "first", "label", "reach", F.explode("lengths").alias("length"))
    shorter = covered.where(F.col("length") == F.floor(F.log(F.greatest("size", F.lit(1))) * 100))
    x, y = covered.alias("x"), shorter.alias("y")
    may_link = "x.a = y.a and x.length = y.length and x.b <> y.b and x.label <> y.label and y.size <= x.size"
    fits = "y.size <= x.reach and x.size <= y.reach and (x.first <> y.first or x.first = x.a)"
    pairs = x.join(y, F.expr(f"{may_link} and {fits}")).select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b"))
    return buckets, pairs


def _pairs_of_few(buckets: DataFrame) -> DataFrame:
    """All pairs in small buckets that can still be near duplicates."""
    x, y = buckets.alias("x"), buckets.alias("y")
    may_link = "x.bucket = y.bucket and x.text.node < y.text.node and x.label <> y.label and (x.first <> y.first or x.first = x.under)"
    fits = F.least("x.text.size", "y.text.size") >= SIMILARITY * F.greatest("x.text.size", "y.text.size") - 1e-6
    return x.join(y, F.expr(may_link) & fits).select(F.col("x.text.node").alias("a"), F.col("y.text.node").alias("b"))


def _led(buckets: DataFrame) -> DataFrame:
    """Each bucket's first text as ``leader`` of the others; every pair once."""
    leaders = buckets.groupBy("bucket").agg(F.min("text").alias("leader"))
    return buckets.join(leaders, "bucket").where("text <> leader").select("leader", "text").distinct()


def link_texts(texts: DataFrame) -> DataFrame:
    """Classes of near-duplicate texts in ``texts`` (``node``, ``text``); equal texts have equal nodes.

    Comparing all pairs that share a sketch would square the size of a large
    group.  So each bucket compares its members with one leader, the most
    typical text.  Members that this leaves in different classes meet again
    only where they share rare shingles that their leader lacks, without which
    they cannot be near duplicates.  Returns ``node`` and ``label`` of all
    texts with a near duplicate.

    Only sketches travel for all texts.  Words are kept just for those that
    share one, so later comparisons move no other text.
    """
    sketched = texts.mapInPandas(_sketch_texts, "node long, size int, sketches array<long>")
    sketched = materialize(sketched.dropDuplicates(["node"]), "sketches")
    members = sketched.select("node", "size", F.explode(F.array_distinct("sketches")).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(shared, "bucket"), "buckets")
    # The text in the fullest buckets is the most typical of its group: it goes first everywhere.
    fullness = members.groupBy("node").agg((-F.sum("n")).alias("fullness"))
    led = materialize(_led(members.join(fullness, "node").select("bucket", F.struct("fullness", "node", "size").alias("text"))), "leaders")
    pairs = led.select(F.col("leader.node").alias("a"), F.col("text.node").alias("b"))
    compared = materialize(led.select(F.explode(F.array("leader.node", "text.node")).alias("node")).distinct(), "compared")
    words = texts.dropDuplicates(["node"]).join(compared, "node", "left_semi").select("node", "text")
    words = materialize(words.mapInPandas(_hash_words, "node long, words binary"), "words")
    links, affordable = None, 2 * led.count()
    while True:
        found = materialize(_with_words(pairs, words).select("a", "b", "words_a", "words_b").mapInPandas(_verify, "a long, b long"), "near-links")
        links = found if links is None else links.unionAll(found)
        labels = connected_components(links)
        if led.isEmpty():
            return labels
        buckets, covered = _leftover(led, labels, words)
        mixed = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("label").alias("least"), F.max("label").alias("most"))
        buckets = materialize(buckets.join(mixed.where("least < most").select("bucket", "n"), "bucket"), "buckets")
        all_pairs = buckets.agg(F.sum(F.col("n") - 1) / 2).first()[0] or 0
        few = F.col("n") <= FEW if all_pairs > affordable else F.lit(True)
        led = materialize(_led(buckets.where(~few)), "leaders")
        compared = led.select(F.col("leader.node").alias("a"), F.col("text.node").alias("b"))
        pairs = materialize(compared.unionAll(_pairs_of_few(buckets.where(few))).unionAll(covered).distinct(), "pairs")
        if pairs.isEmpty():
            return labels


def _text_node():
    return F.xxhash64(F.coalesce("text", F.lit("")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every row of ``docs``: itself, its copies and its near duplicates.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` of the class)
    and ``class_size``.  Equal texts are copies, a null text counts as empty,
    and texts of fewer than five words are near duplicates only if their words
    are the same.  Classes are chained: each member is a near duplicate of
    some other one.  An empty table gives an empty result; other columns are
    ignored.
    """
    nodes, classes = _classes(docs)
    summary = classes.withColumnRenamed("class", "c")
    return nodes.join(summary, F.col("class") == F.col("c")).select("doc_id", F.col("first_id").alias("class_id"), "class_size")


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with their class, and one row per class: its smallest id, the text that has it, and its size."""
    keyed = docs.select("doc_id", _text_node().alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    labels = link_texts(keyed.select("node", "text"))
    nodes = keyed.select("doc_id", "node").join(labels, "node", "left").select("doc_id", "node", F.coalesce("label", "node").alias("class"))
    nodes = materialize(nodes, "document-classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node"))
    classes = nodes.groupBy("class").agg(first.alias("f"), F.count("*").alias("class_size"))
    return nodes, classes.select("class", F.col("f.doc_id").alias("first_id"), F.col("f.node").alias("first_node"), "class_size")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of the smallest id from each class; its own columns only."""
    _, classes = _classes(docs)
    key = F.struct("doc_id", _text_node().alias("node")).alias("key")
    first = classes.select(F.struct(F.col("first_id").alias("doc_id"), F.col("first_node").alias("node")).alias("key"))
    kept = docs.select(F.struct("*").alias("document"), key).join(first, "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("document.*")
