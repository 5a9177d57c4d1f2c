"""Remove repeated passages of exact length by a depth-limited radix sort of suffixes.

A suffix array orders all suffixes in full; to find repeated windows of 100
bytes it is enough to order them through 100 bytes.  Here a most-significant-
digit radix sort does that: each pass splits the groups of the pass before by
the next eight bytes and lets go of suffixes that stand alone.  Groups left at
full depth are exactly the repeated windows.

The first digit decides where a suffix is sorted, and most suffixes should
not travel at all.  It is the smallest hash among the 50-byte strings inside
the window: equal windows agree on it, neighbouring windows mostly share it
and so travel together, and digits found only once need no sorting.  Where a
digit stands in too many texts for one task, all further digits are taken at
once instead: its windows are spread by a hash of their full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import materialize

WIDTH = 100
GRAM = 50
#: A first digit in more places than this is not sorted in one task.
SORTED_PLACES = 10_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every position, built from those of 1, 2, 4 ... bytes."""
    part, size, done, total = data.astype(np.uint64) + np.uint64(1), 1, 0, None
    count = len(data) - GRAM + 1
    while True:
        if GRAM & size:
            piece = part[done : done + count]
            total = piece.copy() if total is None else (total ^ (total >> np.uint64(31))) * MIX + piece
            done += size
        if done == GRAM:
            total ^= total >> np.uint64(32)
            return total * MIX
        left = part[:-size] * MIX
        left ^= left >> np.uint64(29)
        part, size = left + part[size:], size * 2


def _slide(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``span`` neighbours."""
    part, size = values, 1
    while 2 * size <= span:
        part, size = pick(part[:-size], part[size:]), 2 * size
    return pick(part[: len(values) - span + 1], part[span - size :]) if span > size else part


def first_digits(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First digits of all windows of a text, as runs: where each run starts, and its digit."""
    if len(data) < WIDTH:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    least = _slide(_gram_hashes(data), WIDTH - GRAM + 1, np.minimum)
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return starts, least[starts].view(np.int64)


def digit_places(data: np.ndarray) -> np.ndarray:
    """The first digits of a text, each listed once, or twice if such a string stands in several places.

    Places are counted one by one, not by runs of windows, as text with a short
    period repeats windows inside a single run.
    """
    if len(data) < WIDTH:
        return np.empty(0, np.int64)
    span = WIDTH - GRAM + 1
    hashes = _gram_hashes(data)
    least = np.pad(_slide(hashes, span, np.minimum), span - 1)
    digits, places = np.unique(hashes[_slide(least, span, np.maximum) == hashes].view(np.int64), return_counts=True)
    return np.repeat(digits, np.minimum(places, 2))


def repeated_windows(contents: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows equal to an earlier one in the same group, as content number and start in it."""
    lengths = np.array([len(c) for c in contents])
    data = b"".join(contents)
    digits = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    counts = lengths - WIDTH + 1
    number = np.repeat(np.arange(len(contents)), counts)
    start = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(lengths) - lengths)[number] + start
    rows, group = np.arange(len(number)), groups[number]
    for depth in [*range(0, WIDTH - 8, 8), WIDTH - 8]:
        digit = digits[at[rows] + depth].astype(np.uint64)
        order = np.lexsort((digit, group))
        rows, digit, group = rows[order], digit[order], group[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])][: len(rows)]
        alone = new & np.r_[new[1:], True][: len(rows)]
        group = np.cumsum(new)[~alone]
        rows = rows[~alone]
        if not len(rows):
            return rows, rows
    # The sorts are stable, so each group still has its windows in their first order.
    later = np.sort(rows[np.r_[False, group[1:] == group[:-1]]])
    return number[later], start[later]


def _bytes_of(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def _digits_of_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [digit_places(np.frombuffer(_bytes_of(t), np.uint8)) for t in batch["text"]]
        yield pd.DataFrame({"key": batch["key"], "digits": found})


def _shared_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut out the stretches of each text whose first digit occurs elsewhere too."""
    for batch in batches:
        for low in range(0, len(batch), 200):
            rows = []
            for key, doc_id, text, shared in batch.iloc[low : low + 200][["key", "doc_id", "text", "digits"]].itertuples(index=False):
                data = _bytes_of(text)
                starts, digits = first_digits(np.frombuffer(data, np.uint8))
                ends = np.r_[starts[1:], len(data) - WIDTH + 1] + WIDTH - 1
                for i in np.flatnonzero(np.isin(digits, shared)):
                    rows.append((digits[i], doc_id, key, starts[i], data[starts[i] : ends[i]]))
            yield pd.DataFrame(rows, columns=["digit", "doc_id", "key", "start", "content"]).astype({"doc_id": "Int64"})


def _windows_of_common_digits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of each text whose first digit is common, as a 128-bit hash."""
    for batch in batches:
        for key, doc_id, text, common in batch[["key", "doc_id", "text", "common"]].itertuples(index=False):
            data = _bytes_of(text)
            starts, digits = first_digits(np.frombuffer(data, np.uint8))
            sizes = np.diff(np.r_[starts, len(data) - WIDTH + 1])
            at = np.flatnonzero(np.repeat(np.isin(digits, common), sizes))
            if len(at):
                found = pd.DataFrame({"window": [xxhash.xxh3_128_digest(data[i : i + WIDTH]) for i in at], "key": key, "start": at})
                yield found.assign(doc_id=pd.array([doc_id], "Int64").repeat(len(at)))


def _common_repeats(texts: DataFrame) -> DataFrame:
    """Windows with a ``common`` first digit that also start earlier, as ``key``, ``low`` and ``high``."""
    schema = "window binary, key long, start long, doc_id long"
    windows = materialize(texts.mapInPandas(_windows_of_common_digits, schema), "common-windows")
    windows = windows.select("window", F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "key", "start").alias("place"))
    first = windows.groupBy("window").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    later = windows.join(first, "window").where("place > first")
    return later.select("place.key", F.col("place.start").alias("low"), F.col("place.start").alias("high"))


def _sort_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find repeats within each first digit; rows come sorted by digit, document and start."""

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["digit", "key", "start"])
        again = rows.duplicated(["digit", "content"])
        copies = rows[again]
        found = [pd.DataFrame({"key": copies["key"], "low": copies["start"], "high": copies["start"] + copies["content"].str.len() - WIDTH})]
        rows = rows[~again].reset_index(drop=True)
        if len(rows):
            number, start = repeated_windows(rows["content"].tolist(), pd.factorize(rows["digit"])[0])
            new = np.r_[True, (number[1:] != number[:-1]) | (start[1:] != start[:-1] + 1)][: len(number)]
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(number)][: len(first)] - 1
            base = rows["start"].to_numpy()[number[first]]
            found.append(pd.DataFrame({"key": rows["key"].to_numpy()[number[first]], "low": base + start[first], "high": base + start[last]}))
        return pd.concat(found)

    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        open_digit = rows["digit"] == rows["digit"].iloc[-1] if len(rows) else np.empty(0, bool)
        held = rows[open_digit]
        if not open_digit.all():
            yield sort(rows[~open_digit])
    if held is not None and len(held):
        yield sort(held)


def remove_windows(text: str, low: np.ndarray, high: np.ndarray) -> tuple[bytes, int, int]:
    """The bytes left when all windows starting between each ``low`` and ``high`` go, their number, and the gaps."""
    data = np.frombuffer(_bytes_of(text), np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, low, 1)
    np.add.at(change, high + WIDTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    return data[~gone].tobytes(), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]][: len(gone)]).sum())


def _cut_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    none = np.empty(0, np.int64)
    for batch in batches:
        rows = []
        for text, low, high in zip(batch["text"], batch["low"], batch["high"]):
            kept, removed, spans = remove_windows(text, none if low is None else low, none if high is None else high)
            rows.append((len(kept) + removed, removed, spans, hashlib.sha256(kept).hexdigest(), kept))
        found = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)


def remove_repeated_passages(docs: DataFrame, keep_bytes: bool = True, sorted_places: int = SORTED_PLACES) -> DataFrame:
    """Remove every byte inside a 100-byte string that also starts earlier in ``docs``.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one; matches never cross documents.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and, unless
    ``keep_bytes`` is false, the ``kept`` bytes, which may cut a character in
    two.  First digits in more than ``sorted_places`` places are spread over many
    tasks, with the same result.  A null text counts as empty, null ids come first, and rows equal in
    id and text count as one document.  An empty table gives an empty result;
    other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    digits = texts.select("key", "text").mapInPandas(_digits_of_texts, "key long, digits array<long>")
    # Found and dealt out once, for the count and for the join with it; counting keys keeps both alike.
    digits = digits.select("key", F.explode("digits").alias("digit")).repartition("digit")
    places = digits.groupBy("digit").agg(F.count("key").alias("n")).where("n > 1")
    few = F.col("n") <= sorted_places
    shared = digits.join(places, "digit").groupBy("key").agg(
        F.collect_set(F.when(few, F.col("digit"))).alias("digits"), F.collect_set(F.when(~few, F.col("digit"))).alias("common")
    )
    shared = materialize(shared, "shared-digits")
    with_digits = texts.join(shared.hint("shuffle_hash"), "key").select("key", "doc_id", "text", "digits")
    stretches = with_digits.mapInPandas(_shared_stretches, "digit long, doc_id long, key long, start long, content binary")
    ordered = stretches.repartition("digit").sortWithinPartitions("digit", F.col("doc_id").asc_nulls_first(), "key", "start")
    repeats = ordered.mapInPandas(_sort_stretches, "key long, low long, high long")
    # Written apart, so that Spark knows its size and leaves the texts where they are if it is small.
    common = materialize(shared.where(F.size("common") > 0).select("key", "common"), "common-digits")
    if not common.isEmpty():
        repeats = repeats.unionAll(_common_repeats(texts.join(common, "key")))
    repeats = repeats.groupBy("key").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))
    repeats = materialize(repeats, "repeats")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = texts.join(repeats.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "low", "high")
    if keep_bytes:
        return cut.mapInPandas(_cut_texts, schema)
    return cut.mapInPandas(lambda batches: (b.drop(columns="kept") for b in _cut_texts(batches)), schema.rsplit(",", 1)[0])
