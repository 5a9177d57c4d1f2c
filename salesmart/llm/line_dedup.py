"""Drop repeated lines, exact or nearly so, by a segment-partition edit join.

Cut a line into one segment more than the edits allowed: a line within that
many edits still holds one of the segments unchanged, shifted by no more than
the edits.  So each distinct line is indexed by its length and segments, and
probes the index with the few substrings that could be a segment of a line of
equal or slightly smaller length.  Lines that meet are compared by a banded
bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.storage import materialize

MAX_EDITS = 2
MIN_CHARS = 20
#: Lines with other numbers say something else, however alike they are.
NUMBER = re.compile(r"\d+")


@lru_cache(10_000)
def segments(length: int, edits: int = MAX_EDITS) -> list[tuple[int, int]]:
    """Start and length of ``edits + 1`` segments of nearly equal length."""
    parts = edits + 1
    short, longer = divmod(length, parts)
    sizes = [short + (i >= parts - longer) for i in range(parts)]
    return [(sum(sizes[:i]), size) for i, size in enumerate(sizes)]


def _cut(line: str) -> tuple[bytes, int]:
    """The line in four bytes a character, so that its parts need no encoding of their own, and its length."""
    letters = line.encode("utf-32-le", "surrogatepass")
    return letters, len(letters) // 4


def _key(length: int, segment: int, part: bytes) -> int:
    return xxhash.xxh3_64_intdigest(part, length * (MAX_EDITS + 1) + segment) - (1 << 63)


def index_keys(line: str) -> list[int]:
    """The keys under which a line is found."""
    letters, length = _cut(line)
    return [_key(length, i, letters[4 * a : 4 * (a + n)]) for i, (a, n) in enumerate(segments(length))]


@lru_cache(10_000)
def _probes(length: int) -> list[tuple[int, int, int, int]]:
    """Where a line of this length could hold a segment of a line not longer.

    Gives the other line's length, the segment, and its first and last byte.
    Edits before a segment shift it by at most their number, those after it
    bound the shift from the other end; only starts that satisfy both are
    probed.
    """
    found = []
    for shorter in range(MAX_EDITS + 1):
        if length - shorter < MIN_CHARS:
            break
        for i, (a, n) in enumerate(segments(length - shorter)):
            low = max(a - i, a + shorter - (MAX_EDITS - i), 0)
            high = min(a + i, a + shorter + (MAX_EDITS - i), length - n)
            found += [(length - shorter, i, 4 * p, 4 * (p + n)) for p in range(low, high + 1)]
    return found


def probe_keys(line: str) -> list[int]:
    """The keys of all lines, not longer than this one, that could be within the edits allowed."""
    letters, length = _cut(line)
    return list({_key(size, i, letters[a:b]) for size, i, a, b in _probes(length)})


def edit_distance(a: str, b: str, most: int = MAX_EDITS) -> int:
    """Edits between two texts if there are at most ``most``, else a larger number.

    A column of the edit table is two bit vectors, of steps up and down.  Only
    matches within ``most`` of the diagonal count.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[head:], b[head:]
    tail = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if not a or not b:
        return len(a) + len(b)
    places = defaultdict(int)
    for i, letter in enumerate(a):
        places[letter] |= 1 << i
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = full, 0, len(a)
    band = (1 << (2 * most + 1)) - 1
    for j, letter in enumerate(b):
        near = band << (j - most) if j >= most else band >> (most - j)
        match = places.get(letter, 0) & near
        vertical = match | down
        horizontal = (((match & up) + up) ^ up) | match
        rise, fall = (down | ~(horizontal | up)) & full, up & horizontal
        distance += bool(rise & last) - bool(fall & last)
        if distance - (len(b) - 1 - j) > most:
            return most + 1
        rise, fall = (rise << 1 | 1) & full, (fall << 1) & full
        up, down = (fall | ~(vertical | rise)) & full, rise & vertical
    return distance


def letter_counts(lines: pd.Series) -> np.ndarray:
    """How often letters of eight kinds occur in each line, each count in a byte of its own (modulo 256)."""
    letters = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    line = np.repeat(np.arange(len(lines)), np.fromiter(map(len, lines), np.int64, len(lines)))
    return np.bincount(8 * line + (letters & 7), minlength=8 * len(lines)).astype(np.uint8).view(np.int64)


def _counts_allow(a: Column, b: Column) -> Column:
    """Whether two lines can be within ``MAX_EDITS``: an edit changes the letter counts by two at most."""

    def byte(counts: Column, i: int) -> Column:
        return F.shiftright(counts, 8 * i).bitwiseAND(F.lit(255))

    gaps = [F.abs(byte(a, i) - byte(b, i)) for i in range(8)]
    return reduce(lambda x, y: x + y, [F.least(gap, 256 - gap) for gap in gaps]) <= 2 * MAX_EDITS


def _keyed_lines(batches: Iterator[pd.DataFrame], keys_of: Callable[[str], list[int]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lines = batch["line"]
        yield pd.DataFrame({"id": batch["id"], "letters": letter_counts(lines), "keys": [keys_of(x) for x in lines]})


def _close_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pairs = zip(batch["line_a"], batch["line_b"])
        close = [NUMBER.findall(a) == NUMBER.findall(b) and edit_distance(a, b) <= MAX_EDITS for a, b in pairs]
        yield batch.loc[close, ["a", "b"]]


def link_lines(lines: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of distinct lines (``id``, ``line``) with the same numbers, within ``MAX_EDITS`` edits of one another."""

    def keyed(side: str, keys_of: Callable[[str], list[int]]) -> DataFrame:
        found = lines.mapInPandas(partial(_keyed_lines, keys_of=keys_of), "id long, letters long, keys array<long>")
        return found.select(F.col("id").alias(side), F.col("letters").alias(f"letters_{side}"), F.explode("keys").alias("key"))

    held, sought = keyed("a", index_keys), keyed("b", probe_keys)
    could_match = (F.col("a") != F.col("b")) & _counts_allow(F.col("letters_a"), F.col("letters_b"))
    pairs = held.join(sought, "key").where(could_match).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = materialize(pairs.distinct(), "line-pairs")
    a, b = (lines.select(F.col("id").alias(x), F.col("line").alias(f"line_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").mapInPandas(_close_lines, "a long, b long")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keep each line only where it first stands, in order of ``doc_id`` and place.

    Lines are repeats if equal, or linked through lines that differ by at most
    ``MAX_EDITS`` characters added, removed or changed, none of them a digit of
    a number.  Lines of fewer than
    ``MIN_CHARS`` characters are repeats only if equal, as a few edits make
    another word of them, and blank lines are left alone.  Returns
    ``doc_id``, ``n_lines``, ``n_dropped``, ``n_links`` (near copies of the
    document's lines among all distinct lines) and the ``text`` that is left.
    A null text counts as empty, null ids come first, rows equal in id and
    text count as one document, an empty table gives an empty result and other
    columns are ignored.
    """
    key = F.xxhash64("doc_id", "text")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", key)
    placed = texts.select("key", "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.col("line").rlike(r"\S"))
    placed = placed.withColumn("id", F.xxhash64("line"))
    lines = materialize(placed.where(F.length("line") >= MIN_CHARS).groupBy("id").agg(F.min("line").alias("line")), "lines")
    links = materialize(link_lines(lines), "line-links")
    labels = connected_components(links).withColumnRenamed("node", "id")
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    linked = labels.join(degrees, "id")
    where = F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "key", "at")
    standing = placed.select("id", where.alias("where")).join(linked, "id", "left")
    standing = standing.select(F.coalesce("label", "id").alias("label"), "where", F.coalesce("links", F.lit(0)).alias("links"))
    standing = materialize(standing, "line-places")
    first = standing.groupBy("label").agg(F.min("where").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = standing.join(first, "label", "left")
    dropped = F.collect_set(F.when(F.col("where") != F.col("first"), F.col("where.at")))
    per_text = repeats.where("first is not null or links > 0").groupBy(F.col("where.key").alias("key")).agg(
        dropped.alias("dropped"), F.sum("links").alias("n_links")
    )
    found = texts.join(per_text, "key", "left").withColumn("lines", F.split("text", "\n"))
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    return found.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n").alias("text"),
    )
