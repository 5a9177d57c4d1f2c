"""Document quality by weak supervision: rules vote, their accuracies are estimated, not assumed.

Each rule looks at one measurable trait of a text and votes good (1), bad (-1)
or abstains (0).  Expectation-maximization over the counts of vote patterns
estimates how often each rule casts each vote on good and on bad documents,
and every document gets the posterior probability of being good.  No labels
are needed.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import materialize

SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_windows(hashes: Column) -> Column:
    """Sorted positions whose hash occurs at another position too."""
    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))

    def shared(s: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return F.coalesce(x["h"] == F.get(s, other)["h"], F.lit(False))

        return F.array_sort(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    # The one-element array gives the sorted list a name, so that it is built once per document.
    return F.flatten(F.transform(F.array(F.array_sort(placed)), shared))


def _covered(starts: Column, width: int) -> Column:
    """How many positions the windows of ``width`` at the sorted ``starts`` cover together."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).alias("last"))
    return F.aggregate(
        starts,
        state,
        lambda a, s: F.struct((a["n"] + F.least(s - a["last"], F.lit(width))).alias("n"), s.alias("last")),
        lambda a: a["n"],
    )


def measure(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The columns ``carry`` with the measures that the rules judge; a null text has no words.

    ``n_repeat_words`` counts the words inside three-word windows found twice
    or more in the text, ``n_dup_lines`` the lines with a word that equal an
    earlier line.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        *carry,
        text.alias("__text"),
        F.array_remove(F.split(text, SPACE), "").alias("__words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("__lines"),
    )
    words, lines, hashes = F.col("__words"), F.col("__lines"), F.col("__windows")
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    split = split.withColumn(
        "__windows", F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    )
    all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)

    def count(pattern: str) -> Column:
        return F.regexp_count("__text", F.lit(pattern)).cast("long")

    return split.select(
        *carry,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(all_differ, F.lit(0).cast("long")).otherwise(_covered(_repeated_windows(hashes), 3)).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"!").alias("n_exclamations"),
        count(r"[#*$%&|<>]+").alias("n_symbol_runs"),
        count(r"[\x20\n][^\x20\x09-\x0D\p{L}]+(?=[\x20\n])").alias("n_letterless"),
        count(r"[\x20\n]\p{L}{1,3}(?=[\x20\n])").alias("n_short_words"),
    )


def _vote(good: Column | None, bad: Column | None) -> Column:
    vote = F.when(F.lit(False), 0)
    if bad is not None:
        vote = vote.when(bad, -1)
    if good is not None:
        vote = vote.when(good, 1)
    return vote.otherwise(0).cast("tinyint")


def rule_votes() -> dict[str, Column]:
    """The rules by name.  A rule abstains where its trait says little, and all do on a text without words."""
    words = F.nullif(F.col("n_words"), F.lit(0)).cast("double")
    chars = F.nullif(F.col("word_chars"), F.lit(0)).cast("double")
    lines = F.nullif(F.col("n_lines"), F.lit(0)).cast("double")
    symbols, marked, letterless = F.col("n_symbols") / words, F.col("n_symbol_runs") / words, F.col("n_letterless") / words
    length = chars / words
    return {
        "symbols": _vote(symbols < 0.03, symbols >= 0.15),
        "marked_words": _vote(marked < 0.03, marked >= 0.12),
        "letterless_words": _vote(None, letterless >= 0.15),
        "short_words": _vote(F.col("n_short_words") / words >= 0.15, None),
        "capitals": _vote(None, F.col("n_capitals") / chars >= 0.35),
        "exclamations": _vote(None, F.col("n_exclamations") / words >= 0.15),
        "repeated_words": _vote(None, F.col("n_repeat_words") / words >= 0.4),
        "repeated_lines": _vote(None, F.col("n_dup_lines") / lines >= 0.5),
        "vocabulary": _vote(None, F.sqrt(words) / F.col("n_distinct_words") >= 1.0),
        "word_length": _vote(None, (length < 2) | (length > 20)),
    }


#: Rules that vote for good documents too; the others only know defects, and mostly abstain on bad ones as well.
TWO_SIDED = ("symbols", "marked_words", "short_words")


def expected_votes(rule: str, kind: str) -> dict[int, float]:
    """Chance of each vote of a rule on ``good`` or ``bad`` documents before any document is seen."""
    if rule in TWO_SIDED:
        return {"good": {1: 0.8, 0: 0.16, -1: 0.04}, "bad": {1: 0.3, 0: 0.3, -1: 0.4}}[kind]
    return {"good": {1: 0.01, 0: 0.95, -1: 0.04}, "bad": {1: 0.01, 0: 0.74, -1: 0.25}}[kind]


def _posterior(names: list[str], model: dict) -> Column:
    """Probability of a good document given the votes of all rules."""

    def term(name: str) -> Column:
        good, bad = model["good"][name], model["bad"][name]
        odds = {vote: log(good[vote] / bad[vote]) for vote in (-1, 0, 1)}
        return F.when(F.col(name) == 1, odds[1]).when(F.col(name) == -1, odds[-1]).otherwise(odds[0])

    prior = F.lit(log(model["share"] / (1 - model["share"])))
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, (term(n) for n in names), prior)))


def fit_rules(
    votes: DataFrame, names: list[str], prior_weight: float = 50.0, tolerance: float = 1e-3, max_steps: int = 40
) -> dict:
    """Estimate how each rule votes on good and on bad documents, and the share of good ones.

    ``votes`` is first counted by vote pattern, at most ``3 ** len(names)``
    rows whatever the corpus size; each step is one aggregate over that table.
    ``prior_weight`` imagined documents per class that vote as expected
    keep a rule from being trusted or distrusted on thin evidence, and keep the
    two classes from trading places.
    """
    patterns = materialize(votes.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    model = {"share": 0.8, **{kind: {n: expected_votes(n, kind) for n in names} for kind in ("good", "bad")}}
    part = {"good": F.col("n") * F.col("p"), "bad": F.col("n") * (1 - F.col("p"))}
    sums = [F.coalesce(F.sum(part[kind]), F.lit(0.0)).alias(kind) for kind in part] + [
        F.coalesce(F.sum(F.when(F.col(name) == vote, part[kind])), F.lit(0.0)).alias(f"{kind} {name} {vote}")
        for kind in part
        for name in names
        for vote in (-1, 0, 1)
    ]
    for _ in range(max_steps):
        row = patterns.withColumn("p", _posterior(names, model)).agg(*sums).first()
        new = {"share": (row["good"] + 0.8 * prior_weight) / (row["good"] + row["bad"] + prior_weight)}
        for kind in part:
            new[kind] = {
                name: {
                    vote: (row[f"{kind} {name} {vote}"] + prior_weight * expected_votes(name, kind)[vote]) / (row[kind] + prior_weight)
                    for vote in (-1, 0, 1)
                }
                for name in names
            }
        moved = max(abs(new[kind][name][vote] - model[kind][name][vote]) for kind in part for name in names for vote in (-1, 0, 1))
        model = new
        if moved < tolerance:
            break
    return model


def judge_quality(docs: DataFrame, carry: list[str], min_probability: float = 0.5) -> DataFrame:
    """Judge every row of ``docs`` by its ``text``; return ``carry``, the measures and the verdict.

    ``base_failed`` marks texts of fewer than 50 words, or with more than half
    of their words in repeated three-word windows.  Other documents are
    ``kept`` if their ``probability`` of being good reaches
    ``min_probability``.  A null text counts as empty.  Repeated rows are
    judged alike, an empty table gives an empty result, and columns outside
    ``carry`` are ignored.
    """
    packed = docs.select(F.struct(*carry).alias("__row"), "text")
    measured = materialize(measure(packed, ["__row"]).withColumns(rule_votes()), "quality")
    names = list(rule_votes())
    model = fit_rules(measured, names)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.select(
        "__row", *MEASURES, failed.alias("base_failed"), _posterior(names, model).alias("probability")
    )
    return judged.select(
        "__row.*", *MEASURES, "base_failed", (~F.col("base_failed") & (F.col("probability") >= min_probability)).alias("kept"), "probability"
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their own columns only."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    return judge_quality(whole, ["document"]).where("kept").select("document.*")
