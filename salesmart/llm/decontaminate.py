"""Find benchmark passages in training documents, by runs of words held in a broadcast hash set.

A benchmark window is thirteen consecutive words, or a whole shorter item.
Comparing every document position with every window would carry the corpus
seven times over, so documents are probed at every seventh position only, with
the seven words found there: any thirteen-word window holds one such run
whole.  The few positions that hit are then compared word for word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import document_key, materialize

WINDOW = 13
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MAX_BROADCAST_PROBES = 20_000_000


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def _probe_shape(width: int) -> tuple[int, int]:
    """Probe length and step such that every window of ``width`` words holds a whole probe."""
    length = width // 2 + 1
    return length, width - length + 1


def _probe_hash(width: int, words: Column) -> Column:
    return F.xxhash64(F.lit(width), words)


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Each distinct window of the items: its ``width``, ``words`` and the ``items`` that hold it."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    sized = items.withColumn("width", F.least(F.size("words"), F.lit(width)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    windows = sized.select("item_id", "width", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.col("width")))).alias("words"))
    return windows.groupBy("width", "words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def _window_probes(width: int) -> Column:
    """The hashes of every probe inside a benchmark window."""
    length, step = _probe_shape(width)
    return F.array(*[_probe_hash(width, F.slice("words", i, length)) for i in range(1, step + 1)])


def _document_probes(words: Column, width: int) -> Column:
    """Every probe of a document with the words of all windows that hold it."""
    length, step = _probe_shape(width)
    last = F.size(words) - length
    positions = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))

    def probe(at: Column) -> Column:
        first = F.greatest(at - (step - 1), F.lit(0))
        return F.struct(
            F.lit(width).alias("width"),
            _probe_hash(width, F.slice(words, at + 1, length)).alias("hash"),
            first.alias("first"),
            F.slice(words, first + 1, at + width - first).alias("near"),
        )

    return F.transform(positions, probe)


def find_occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place where a benchmark window occurs: document ``key``, word ``start``, ``width``, ``items``."""
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect())  # at most thirteen numbers
    if not widths:
        return docs.select(document_key().alias("key"), F.lit(0).alias("start")).crossJoin(windows.drop("words")).limit(0)
    by_width = [windows.where(F.col("width") == w).select(F.explode(_window_probes(w)).alias("hash")) for w in widths]
    probes = by_width[0]
    for more in by_width[1:]:
        probes = probes.unionAll(more)
    probes = materialize(probes.distinct(), "benchmark-probes")
    if probes.count() <= MAX_BROADCAST_PROBES:
        probes = F.broadcast(probes)
    words = F.col("words")
    found = (
        docs.select(document_key().alias("key"), words_of(F.col("text")).alias("words"))
        .select("key", F.explode(F.concat(*[_document_probes(words, w) for w in widths])).alias("p"))
        .select("key", "p.*")
        .join(probes, "hash", "left_semi")
    )
    candidates = found.select(
        "key",
        "width",
        F.explode(
            F.transform(
                F.when(F.size("near") >= F.col("width"), F.sequence(F.lit(0), F.size("near") - F.col("width"))),
                lambda i: F.struct((F.col("first") + i).alias("start"), F.slice("near", i + 1, F.col("width")).alias("words")),
            )
        ).alias("w"),
    ).select("key", "width", "w.*")
    return candidates.join(windows, ["width", "words"]).select("key", "start", "width", "items")


def _union_length(spans: Column) -> Column:
    """Words covered by the sorted ``(start, width)`` spans, overlaps counted once."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def add(a: Column, s: Column) -> Column:
        end = F.greatest(a["end"], s["start"] + s["width"])
        return F.struct((a["n"] + end - F.greatest(a["end"], s["start"])).alias("n"), end.alias("end"))

    return F.aggregate(spans, zero, lambda a, s: F.when(s["start"] + s["width"] > a["end"], add(a, s)).otherwise(a), lambda a: a["n"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``, how much of its text occurs in benchmark windows.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence),
    ``n_items``, ``items_sha256`` (of the sorted item ids, joined by commas)
    and ``contaminated``: at least one hit, and hits are a twentieth of the
    words or more.  A null text has no words; null or empty items match
    nothing; repeated rows get equal results; an empty table gives an empty
    one; other columns are ignored.
    """
    hits = _hits_per_document(docs, benchmark)
    counted = docs.select(
        "doc_id",
        document_key().alias("key"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_ANY_CASE)).cast("long").alias("n_words"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, "key", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def _hits_per_document(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    windows = materialize(benchmark_windows(benchmark), "benchmark-windows")
    found = find_occurrences(docs, windows)
    return found.groupBy("key").agg(
        _union_length(F.array_sort(F.collect_set(F.struct("start", "width")))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`contamination` marks; all columns kept."""
    # Written first, so that Spark knows its size and leaves the texts where they are if it is small.
    hits = materialize(_hits_per_document(docs, benchmark).select("key", "n_hit"), "benchmark-hits")
    joined = docs.select(F.struct("*").alias("document"), document_key().alias("key")).join(hits, "key", "left")
    # Only texts with a hit need their words counted.
    n_words = F.regexp_count(F.coalesce("document.text", F.lit("")), F.lit(WORD_ANY_CASE))
    return joined.where(F.when(F.col("n_hit").isNull(), True).otherwise(20 * F.col("n_hit") < n_words)).select("document.*")
