"""Language-model scores from a hierarchical Pitman-Yor model.

The context of a token is the word before it, or the start of the text.  Each
context has a restaurant whose tables serve words; every new table there seats
a customer in the restaurant of the whole corpus, which all contexts share as
their parent and which draws new words evenly from the vocabulary.

Restaurants are far too many for one task, but tables for a word in a context
depend on others only through two totals: the tables of the context and the
customers of the word in the parent.  For common words both totals are known to
all tasks.  A rare word has a task of its own choice, its home, where all pairs
with it meet, so its totals are known there.  In a Gibbs sweep every task seats
its customers anew, given the totals of the sweep before, and only the totals of
common words return to the driver.  Predictions are averaged over several sweeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import materialize

#: Words whose totals all tasks know; those of any other word are kept at its home.
COMMON = 32_768
BURN_IN = 2
SAMPLES = 3
BLOCK_TOKENS = 2_000_000
#: Tokens for each task that seats customers.
TASK_TOKENS = 2_000_000
STRENGTH = 1.0
END = 0
BLOCK = (
    "block long, keys array<struct<doc_id: long, known: boolean>>, held_out binary, lengths binary, words binary, codes binary"
)
PAIRS = "task int, block long, context binary, word binary, count binary"
CELLS = "task int, context binary, word binary, count binary, at_home binary, place binary, blocks array<long>, sizes array<long>"
ANSWERS = "block long, task int, chance binary, backoff binary, count binary"


def pack(values: np.ndarray) -> bytes:
    """Compress numbers, all their lowest bytes first, so that small or sorted ones take little room."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    size = int.from_bytes(data[:8], "little")
    values = pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""
    return np.frombuffer(np.frombuffer(values, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.tobytes(), kind)


class WordHashes(dict):
    """Remembers the 64-bit hash of every word it was asked for; 0 is kept for the end of a text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = max(xxhash.xxh3_64_intdigest(word) >> 1, 1)
        return value

    def of(self, text: str) -> np.ndarray:
        """Hashes of the words, in lower case for A-Z and split at ASCII white space, and of the end."""
        words = text.encode("utf-8", "surrogatepass").lower().split()
        return np.fromiter((*map(self.__getitem__, words), END), np.int64, len(words) + 1)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn documents into blocks of a few million tokens, each with its own dictionary."""
    hashes, rows, size = WordHashes(), [], 0

    def block() -> pd.DataFrame:
        words, codes = np.unique(np.concatenate([r[2] for r in rows]), return_inverse=True)
        return pd.DataFrame(
            {
                "block": [int(rows[0][3])],
                "keys": [[{"doc_id": None if pd.isna(r[0]) else int(r[0]), "known": not pd.isna(r[0])} for r in rows]],
                "held_out": [np.array([r[1] for r in rows], bool).tobytes()],
                "lengths": [pack(np.array([len(r[2]) for r in rows], np.int64))],
                "words": [pack(words)],
                "codes": [pack(codes.astype(np.int32))],
            }
        )

    for batch in batches:
        for doc_id, held_out, text, number in zip(batch["doc_id"], batch["held_out"], batch["text"], batch["number"]):
            rows.append((doc_id, held_out, hashes.of(text), number))
            size += len(rows[-1][2])
            if size >= BLOCK_TOKENS:
                yield block()
                rows, size = [], 0
    if rows:
        yield block()


class Block:
    """One unpacked block of token codes."""

    def __init__(self, row):
        self.keys = row["keys"]
        self.held_out = np.frombuffer(row["held_out"], bool)
        self.lengths = unpack(row["lengths"])
        self.words = unpack(row["words"])
        self.codes = unpack(row["codes"], np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def training(self) -> np.ndarray:
        return np.repeat(~self.held_out, self.lengths)


class Pairs:
    """The distinct pairs of context and word in a block, and the tasks that know about them.

    A common word is named by its place among the common ones, a rare one by a
    negative number.  Pairs of two rare words go to the homes of both.
    """

    def __init__(self, block: Block, common: np.ndarray, tasks: int):
        names = -1 - block.words
        if len(common):
            place = np.searchsorted(common, block.words).clip(max=len(common) - 1)
            names = np.where(common[place] == block.words, place, names)
        before = np.r_[0, block.codes[:-1]].astype(np.int64)  # code 0 is the end of a text
        before[block.starts] = 0
        pairs, self.of_token = np.unique(before * len(names) + block.codes, return_inverse=True)
        context, word = np.divmod(pairs, len(names))
        home, rare = names % tasks, names < 0
        self.context, self.word = names[context], names[word]
        task = np.where(rare[word], home[word], np.where(rare[context], home[context], (home[context] + 31 * home[word]) % tasks))
        self.twice = np.flatnonzero(rare[word] & rare[context] & (home[context] != task))
        self.task = np.r_[task, home[context[self.twice]]]
        self.order = np.argsort(self.task, kind="stable")
        self.sent = np.r_[np.arange(len(pairs)), self.twice][self.order]


def _block_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, row in batch.iterrows():
            block = Block(row)
            counts = np.bincount(block.codes[block.training()], minlength=len(block.words))
            yield pd.DataFrame({"word": block.words, "n": counts})[counts > 0]


def _block_pairs(batches: Iterator[pd.DataFrame], common: np.ndarray, tasks: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, row in batch.iterrows():
            block = Block(row)
            pairs = Pairs(block, common, tasks)
            count = np.bincount(pairs.of_token[block.training()], minlength=len(pairs.word))
            found, starts = np.unique(pairs.task[pairs.order], return_index=True)
            columns = {"context": pairs.context, "word": pairs.word, "count": count}
            parts = {name: [pack(x) for x in np.split(values[pairs.sent], starts[1:])] for name, values in columns.items()}
            yield pd.DataFrame({"task": found, "block": row["block"], **parts})


def _task_cells(rows: pd.DataFrame, common: int, tasks: int) -> pd.DataFrame:
    """Add up the pairs that all blocks sent to one task; ``place`` leads from each pair sent to its sum.

    The task's rare words are numbered on from the common ones; ``at_home`` tells which of them have their home here.
    """
    parts = {name: [unpack(x) for x in rows[name]] for name in ("context", "word", "count")}
    context, word, count = (np.concatenate(x) for x in parts.values())
    rare, number = np.unique(np.r_[context[context < 0], word[word < 0]], return_inverse=True)
    split = np.count_nonzero(context < 0)
    context[context < 0], word[word < 0] = common + number[:split], common + number[split:]
    size, task = common + len(rare), int(rows["task"].iloc[0])
    cells, place = np.unique(context * size + word, return_inverse=True)
    return pd.DataFrame(
        {
            "task": [task],
            "context": [pack((cells // size).astype(np.int32))],
            "word": [pack((cells % size).astype(np.int32))],
            "count": [pack(np.bincount(place, count).astype(np.int64))],
            "at_home": [pack(rare % tasks == task)],
            "place": [pack(place.astype(np.int32))],
            "blocks": [rows["block"].tolist()],
            "sizes": [[len(x) for x in parts["word"]]],
        }
    )


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by the customers of each dish, seated one after another.

    ``new_table`` is the weight of opening a table; a customer joins one of
    the dish's tables with its customers less the discount of each table.
    Once a dish has many customers, those of the next eighth are seated at
    once, as the odds hardly move among them.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    left, seated = np.flatnonzero(customers > 1), 1
    while len(left):
        group = np.minimum(max(1, seated // 8), customers[left] - seated)
        odds = new_table[left] / (new_table[left] + seated - discount * tables[left])
        tables[left] += rng.binomial(group, odds)
        seated += max(1, seated // 8)
        left = left[customers[left] > seated]
    return tables


class Model:
    """What all tasks know of a seating: totals of the common words, and of the parent.

    ``seen`` is how often each common word occurs, ``tables`` what it has as a
    context, ``customers`` and ``root_tables`` what it has in the parent.
    ``rare`` holds the parent's customers and tables for all rare words.
    """

    def __init__(self, seen, tables, customers, root_tables, rare, discount, root_discount, types):
        self.seen, self.tables = seen, tables
        self.discount, self.root_discount, self.types = discount, root_discount, types
        self.root_customers, self.all_root_tables = customers.sum() + rare[0], root_tables.sum() + rare[1]
        self.share = self.root_share(customers, root_tables)

    def new_root_table(self) -> float:
        """The weight of opening a table in the parent."""
        return (STRENGTH + self.root_discount * self.all_root_tables) / self.types

    def root_share(self, customers, tables):
        """Probability of a word in the shared parent, given its customers and tables there."""
        return (customers - self.root_discount * tables + self.new_root_table()) / (STRENGTH + self.root_customers)


class Cells:
    """The counts of one task."""

    def __init__(self, row, common: int):
        self.context, self.word = (unpack(row[name], np.int32) for name in ("context", "word"))
        self.count, self.at_home = unpack(row["count"]), unpack(row["at_home"], bool)
        self.task, self.common, self.size = int(row["task"]), common, common + len(self.at_home)
        self.rare = (self.context >= common) & (self.word >= common)
        known = np.r_[np.ones(common, bool), self.at_home]
        self.knows_context, self.knows_word = known[self.context], known[self.word]

    def total(self, numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(numbers, values, self.size)

    def sweep(self, model: Model, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Seat all customers anew.  Returns the tables of each cell, and the parent's customers and tables for rare words.

        Two rare words share one table: the odds of a second are below one in a thousand.
        The same ``number`` gives the same seating.
        """
        rng = np.random.default_rng([number, self.task])
        tables = np.minimum(self.count, 1).astype(np.float64)
        for _ in range(2):
            of_context = np.r_[model.tables, self.total(self.context, tables)[self.common :]]
            customers = self.total(self.word, tables)[self.common :].astype(np.int64)
            root_tables = seat(customers, np.full(len(customers), model.new_root_table()), model.root_discount, rng)
            share = np.r_[model.share, model.root_share(customers, root_tables)]
            new_table = (STRENGTH + model.discount * of_context[self.context]) * share[self.word]
            tables = seat(self.count, np.where(self.rare, 0.0, new_table), model.discount, rng)
        customers = self.total(self.word, tables)[self.common :]
        return tables, customers, np.minimum(root_tables, customers)

    def predict(self, samples: list[tuple[Model, Model]]) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each cell's word after its context, and the weight of the parent where that is still to be added.

        Of two rare words with different homes, the word's home gives its share
        in the parent, and the context's home the rest.
        """
        own, backoff, share = np.zeros(len(self.count)), np.zeros(self.size), np.zeros(self.size)
        seen = np.r_[samples[0][0].seen, self.total(self.context, self.count)[self.common :]]
        for number, (before, after) in enumerate(samples, BURN_IN):
            tables, customers, root_tables = self.sweep(before, number)
            of_context = np.r_[after.tables, self.total(self.context, tables)[self.common :]]
            own += (self.count - after.discount * tables) / (STRENGTH + seen[self.context]) / len(samples)
            backoff += (STRENGTH + after.discount * of_context) / (STRENGTH + seen) / len(samples)
            share += np.r_[after.share, after.root_share(customers, root_tables)] / len(samples)
        weight, share = backoff[self.context], share[self.word]
        chance = np.where(self.knows_context, np.where(self.knows_word, own + weight * share, own), share)
        return chance, np.where(self.knows_word, 0.0, weight)


def _totals(batches: Iterator[pd.DataFrame], common: int, model: Model | None, number: int) -> Iterator[pd.DataFrame]:
    """Tables of each common word as a context, and its customers in the parent.

    Under -1 are the parent's customers and tables for rare words, under -2 how
    many cells have one and two customers.  Without a model, each word has one
    table in a context.
    """
    sums = np.zeros((common + 2, 2))
    for batch in batches:
        for _, row in batch.iterrows():
            cells = Cells(row, common)
            if model is None:
                tables = np.minimum(cells.count, 1)
                customers = cells.total(cells.word, tables)[common:]
                root_tables = np.minimum(customers, 1)
            else:
                tables, customers, root_tables = cells.sweep(model, number)
            sums[:common, 0] += cells.total(cells.context, tables)[:common]
            sums[:common, 1] += cells.total(cells.word, tables)[:common]
            sums[-1] += customers[cells.at_home].sum(), root_tables[cells.at_home].sum()
            sums[-2] += [(cells.count[cells.knows_word] == n).sum() for n in (1, 2)]
    yield pd.DataFrame({"number": [*range(common), -2, -1], "a": sums[:, 0], "b": sums[:, 1]})[sums.any(1)]


def _discount(once: float, twice: float) -> float:
    """The usual estimate from how many dishes have one and two customers."""
    return min(max(once / (once + 2 * twice), 0.1), 0.95) if once else 0.5


def fit(cells: DataFrame, seen: np.ndarray, types: int, root_discount: float) -> list[tuple[Model, Model]]:
    """Fit the model to the ``cells`` of all tasks; ``seen`` is how often each common word occurs.

    Returns samples, each as the totals before and after its sweep.
    """
    cells = cells.select("task", "context", "word", "count", "at_home")

    def totals(model: Model | None, number: int) -> np.ndarray:
        found = cells.mapInPandas(partial(_totals, common=len(seen), model=model, number=number), "number int, a double, b double")
        sums = np.zeros((len(seen) + 2, 2))
        for row in found.groupBy("number").agg(F.sum("a"), F.sum("b")).collect():
            sums[row[0]] = row[1:]
        return sums

    sums = totals(None, 0)
    discount = _discount(*sums[-2])
    models = [Model(seen, sums[:-2, 0], sums[:-2, 1], np.minimum(sums[:-2, 1], 1), sums[-1], discount, root_discount, types + 1)]
    for number in range(BURN_IN + SAMPLES):
        sums = totals(models[-1], number)
        customers, weight = sums[:-2, 1], np.full(len(seen), models[-1].new_root_table())
        root_tables = seat(customers.astype(np.int64), weight, root_discount, np.random.default_rng(number))
        models.append(Model(seen, sums[:-2, 0], customers, root_tables, sums[-1], discount, root_discount, types + 1))
    return list(zip(models, models[1:]))[BURN_IN:]


def _answers(batches: Iterator[pd.DataFrame], samples: list[tuple[Model, Model]]) -> Iterator[pd.DataFrame]:
    """For each block, the chances of the pairs that it sent, and how often their rare words occur."""
    common = len(samples[0][0].seen)
    for batch in batches:
        for _, row in batch.iterrows():
            cells = Cells(row, common)
            chance, backoff = cells.predict(samples)
            count = np.where(cells.word < common, 0, cells.total(cells.word, cells.count)[cells.word])
            place, ends = unpack(row["place"], np.int32), np.cumsum(row["sizes"])[:-1]
            columns = {"chance": chance.astype(np.float32), "backoff": backoff.astype(np.float32), "count": count.astype(np.int32)}
            parts = {name: [pack(values[x]) for x in np.split(place, ends)] for name, values in columns.items()}
            yield pd.DataFrame({"block": row["blocks"], "task": row["task"], **parts})


def _score(block_rows: pd.DataFrame, answers: pd.DataFrame, common: np.ndarray, seen: np.ndarray, tasks: int, tokens: int, types: int) -> pd.DataFrame:
    """Scores of one block's documents, given the answers of all tasks to its pairs."""
    block = Block(block_rows.iloc[0])
    pairs, answers = Pairs(block, common, tasks), answers.sort_values("task")
    chance, backoff, count = (np.empty(len(pairs.order)) for _ in range(3))
    for name, values, kind in (("chance", chance, np.float32), ("backoff", backoff, np.float32), ("count", count, np.int32)):
        values[pairs.order] = np.concatenate([unpack(x, kind) for x in answers[name]])
    size = len(pairs.word)
    chance[pairs.twice] = chance[size:] + backoff[size:] * chance[pairs.twice]
    count = np.where(pairs.word < 0, count[:size], np.r_[seen, 0][np.maximum(pairs.word, 0)])
    base = np.log10((count + 1) / (tokens + types + 1))

    def per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[pairs.of_token], block.starts)

    return pd.DataFrame(
        {
            "doc_id": pd.array([k["doc_id"] if k["known"] else None for k in block.keys], "Int64"),
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            "n_known": per_document((count > 0).astype(np.int64)),
            "train_tokens": tokens,
            "base_score": per_document(base),
            "score": per_document(np.log10(chance[:size])),
        }
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """Fit the model to ``docs`` less a held-out seventh, and score every document's whole text.

    Held out are documents whose id, as text, has a CRC-32 of remainder 2 when
    divided by 7.  Tokens are words in lower case (A-Z) and an end after each
    text.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability with
    add-one counts) and ``score`` (that of the model).  All words not seen in
    training share one place in the vocabulary, in both scores.  Perplexity is
    ``10 ** (-sum(score) / sum(n_tokens))``.  A null text is empty, a null id
    is trained on, repeated rows count as often as they occur, an empty table
    gives an empty result, and other columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    texts = docs.select(
        "doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("number")
    )
    blocks = materialize(texts.mapInPandas(_pack, BLOCK), "token-blocks")
    words = blocks.mapInPandas(_block_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(words, "word-counts")
    sizes = words.agg(F.count("*").alias("types"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    types, tokens, once, twice = sizes
    top = sorted(tuple(r) for r in words.orderBy(F.desc("n"), "word").limit(COMMON).collect())
    common, seen = np.array([r[0] for r in top], np.int64), np.array([r[1] for r in top], np.int64)
    tasks = tokens // TASK_TOKENS + 1
    pairs = blocks.mapInPandas(partial(_block_pairs, common=common, tasks=tasks), PAIRS)
    add_up = partial(_task_cells, common=len(common), tasks=tasks)
    cells = pairs.repartition(tasks, "task").groupBy("task").applyInPandas(lambda rows: add_up(rows), CELLS)
    cells = materialize(cells, "context-cells")
    samples = fit(cells, seen, types, _discount(once, twice))
    answers = cells.mapInPandas(partial(_answers, samples=samples), ANSWERS)
    score = partial(_score, common=common, seen=seen, tasks=tasks, tokens=tokens, types=types)
    return blocks.repartition(tasks, "block").groupBy("block").cogroup(answers.repartition(tasks, "block").groupBy("block")).applyInPandas(
        lambda block, answers: score(block, answers),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
