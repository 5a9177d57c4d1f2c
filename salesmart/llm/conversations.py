"""Repair the turn structure of conversations with as few edits as possible.

A sound conversation opens with a system turn or none and then alternates user
and assistant, ending with the assistant.  Each conversation goes through one
task in the order of its turns.  The task keeps the cheapest way to every role
the repaired text can have reached, and for each turn a few bytes that say
which edit led there.  These bytes and the turns themselves go to disk once a
conversation outgrows memory; its end decides which way was the cheapest, and
the turns are then read again and edited.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn with each initial leads from each place in a sound conversation.
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The place reached by the one user or assistant turn that fits.
FITTING = [USER, USER, ASSISTANT, USER]
#: Turns that a conversation still lacks when it ends at each place.
MISSING = [0, 2, 1, 0]
ROLE_AT = {USER: "user", ASSISTANT: "assistant"}

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
#: Edits up to and including the one of a turn: turns inserted before it, then its own.
STEPS = [INSERT * inserted + own for inserted in range(3) for own in (DELETE, KEEP, REROLE)]
SOUND_PAIRS = {"su", "ua", "au"}

SPILL_BYTES = 16 << 20
BATCH_ROWS = 1000
BATCH_CHARS = 8 << 20
SPACE = " \t\n\x0b\f\r"
ARROW_TYPES = {"long": pa.int64(), "string": pa.string()}


@lru_cache(maxsize=None)
def _choices(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """All ways past one turn: place before, place after, cost and index in ``STEPS``."""
    found = []
    for before in range(4):
        for index, step in enumerate(STEPS):
            place, own = before, step[-1]
            for _ in step[:-1]:
                place = FITTING[place]
            if own != DELETE and fault in ("blank", "duplicate"):
                continue
            if own == KEEP:
                place = FOLLOWS[place].get(initial)
            elif own == REROLE:
                place = FITTING[place]
            if place is not None:
                extra = TRUNCATED_COST if fault == "truncated" and own != DELETE else 0
                found.append((before, place, sum(map(COST.get, step)) + extra, index))
    return found


@lru_cache(maxsize=1 << 16)
def _advance(front: tuple, initial: str, fault: str | None) -> tuple[tuple, int, bytes]:
    """Move the cheapest ways past one turn.

    ``front`` holds, for each place, the cost of the cheapest edits that lead
    there, less the least of these, and their rank in alphabetical order.  Equal
    costs go to the edits first in that order.  Ends of turns are compared, so
    no text of edits is the beginning of another.  Few fronts exist, and so
    nearly every turn finds its answer remembered.  Returns the next front, the
    cost it was lowered by, and where each place was reached from.
    """
    best: list = [None] * 4
    for before, after, cost, index in _choices(initial, fault):
        if front[before] is not None:
            way = (front[before][0] + cost, front[before][1], STEPS[index], before, index)
            if best[after] is None or way < best[after]:
                best[after] = way
    least = min(way[0] for way in best if way)
    order = sorted(way[1:3] for way in best if way)
    back = bytes(way[3] * len(STEPS) + way[4] if way else 255 for way in best)
    return tuple((way[0] - least, order.index(way[1:3])) if way else None for way in best), least, back


def _repair(turns: Iterator[tuple]) -> tuple[int, Iterator[tuple]]:
    """The least cost to repair one conversation, and its edited turns one by one."""
    front: tuple = ((0, 0), None, None, None)
    cost = count = 0
    backs, kept = SpooledTemporaryFile(SPILL_BYTES), SpooledTemporaryFile(SPILL_BYTES)
    for turn, role, text, fault in turns:
        front, more, back = _advance(front, role[:1], fault)
        cost += more
        count += 1
        backs.write(back)
        pickle.dump((turn, role, text, fault), kept)
    least, _, place = min((way[0] + MISSING[p] * COST[INSERT], way[1], p) for p, way in enumerate(front) if way)
    steps = bytearray(count)
    end = MISSING[place]
    high = count
    while high:
        low = max(0, high - (1 << 18))
        backs.seek(4 * low)
        block = backs.read(4 * (high - low))
        for i in range(high - 1, low - 1, -1):
            place, steps[i] = divmod(block[4 * (i - low) + place], len(STEPS))
        high = low
    backs.close()
    return cost + least, _edited(kept, steps, end)


def _edited(kept, steps: bytearray, end: int) -> Iterator[tuple]:
    """The turns with their edits: edit, turn, role before, role after, text and fault."""
    kept.seek(0)
    place = START
    for step in steps:
        turn, role, text, fault = pickle.load(kept)
        for _ in STEPS[step][:-1]:
            place = FITTING[place]
            yield INSERT, None, None, ROLE_AT[place], "", None
        edit, after = STEPS[step][-1], role
        if edit == KEEP:
            place = FOLLOWS[place][role[:1]]
        elif edit == REROLE:
            place = FITTING[place]
            after = ROLE_AT[place]
        yield edit, turn, role, after, text, fault
    for _ in range(end):
        place = FITTING[place]
        yield INSERT, None, None, ROLE_AT[place], "", None
    kept.close()


def _log(conv_id, turns: Iterator[tuple]) -> Iterator[tuple]:
    _, edited = _repair(turns)
    for step, (edit, turn, before, after, text, fault) in enumerate(edited, 1):
        yield conv_id, step, edit, turn, before, after, text, fault


def _summary(conv_id, turns: Iterator[tuple]) -> Iterator[tuple]:
    cost, edited = _repair(turns)
    first = last = before = None
    distinct = illegal = 0
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    audit = []
    digest = hashlib.sha256()
    separator = ""
    for edit, turn, role, after, text, fault in edited:
        audit.append(edit)
        if edit != DELETE:
            digest.update(f"{separator}{after}:{text}".encode("utf-8", "surrogatepass"))
            separator = "\n"
        if edit == INSERT:
            continue
        if fault:
            faults[fault] += 1
        if before is not None and before + role[:1] not in SOUND_PAIRS:
            illegal += 1
        before = role[:1]
        if turn is not None and turn != last:
            first, last = turn if first is None else first, turn
            distinct += 1
    gaps = last - first + 1 - distinct if distinct else 0
    yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _by_conversation(batches: Iterator[pa.RecordBatch], work, columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to each run of rows with one ``conv_id``, across batches."""
    opening = next(batches, None)
    if opening is None:
        return
    schema = pa.schema([opening.schema.field(0), *((name, ARROW_TYPES[kind]) for name, kind in columns.items())])
    rows = chain(_rows(opening), chain.from_iterable(map(_rows, batches)))
    results, chars = [], 0
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        for result in work(conv_id, map(itemgetter(slice(1, None)), turns)):
            results.append(result)
            chars += sum(len(value) for value in result if isinstance(value, str))
            if len(results) >= BATCH_ROWS or chars >= BATCH_CHARS:
                yield _batch(results, schema)
                results, chars = [], 0
    if results:
        yield _batch(results, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition, sorted by turn, with the first fault of every turn."""
    text = F.coalesce("text", F.lit(""))
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    end = F.rtrim("text", F.lit(SPACE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(end == "", "blank").when(earlier, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    return plain.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


def _run(turns: DataFrame, work, columns: dict[str, str]) -> DataFrame:
    schema = {"conv_id": turns.schema["conv_id"].dataType.simpleString(), **columns}
    task = partial(_by_conversation, work=work, columns=columns)
    return _in_order(turns).mapInArrow(task, ", ".join(f"{name} {kind}" for name, kind in schema.items()))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with the edit it gets.

    Returns ``conv_id``, ``step`` (from 1), ``edit``, ``turn``, ``old_role``,
    ``role``, ``text`` and ``fault``.  The repaired conversation is what is not
    deleted, in the order of ``step``.  ``edit`` is K (kept), R (given the role
    user or assistant), D (deleted) or I (an empty turn put in).  Faults are
    ``blank`` turns, ``duplicate`` ones, whose role and text stood before, and
    ``truncated`` ones, which do not end a sentence; the first that holds
    counts.  Blank and duplicate turns are always deleted.

    Among the cheapest edits the first in alphabetical order are taken.  Turns
    without a number come first, and turns of equal number are ordered by role
    and text.  A null role or text counts as empty, a null ``conv_id`` is one
    conversation, an empty table gives an empty result, and other columns are
    ignored.
    """
    texts = dict.fromkeys(["old_role", "role", "text", "fault"], "string")
    return _run(turns, _log, {"step": "long", "edit": "string", "turn": "long", **texts})


def summarize_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and what ``repair_conversations`` does to it.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), the number of ``blank``, ``duplicate`` and ``truncated`` turns,
    ``illegal`` (neighbours whose roles do not follow each other), the ``cost``
    of the edits, ``audit`` (their letters in order) and ``repaired_sha256``
    over the repaired lines ``role:text``.  Odd rows count as they do there.
    """
    counts = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "long")
    return _run(turns, _summary, {**counts, "audit": "string", "repaired_sha256": "string"})
