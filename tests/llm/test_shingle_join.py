"""Linked documents against a comparison of all pairs; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from salesmart.llm import shingle_join

SCHEMA = "doc_id long, text string"


def components(rows):
    """Set size and component of each row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\f", " ")
        words = [w for w in words.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) > 0:
                old = label[i]
                label = [label[j] if x == old else x for x in label]
    smallest = {}
    for (doc_id, _), x in zip(rows, label):
        if doc_id is not None:
            smallest[x] = min(smallest.get(x, doc_id), doc_id)
    return sorted((str(row[0]), len(s), str(smallest.get(x))) for row, s, x in zip(rows, sets, label))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(6)) for _ in range(4000)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    base, passage = words(120), words(60)
    texts = [words(rng.randint(1, 90)) for _ in range(40)]
    for _ in range(150):  # near copies with one to four changed words: some link only through others
        copy = list(base)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(120)] = rng.choice(vocabulary)
        texts.append(copy)
    texts += [base[:n] for n in range(30, 121, 3)]  # a chain of shortened copies
    texts += [words(20) + passage + words(20) for _ in range(40)]
    texts += [words(5) + passage + words(5) for _ in range(30)]
    short = words(9)
    texts += [short, [*short, "more"], short[:3], short[:3], short[:4], words(20_000)]
    joined = [" ".join(t) for t in texts]
    joined += [joined[0].upper().replace("É", "é"), joined[1].replace(" ", "\n\t"), "", None, " \n", " ", "É", "é"]
    order = list(range(len(joined)))
    rng.shuffle(order)
    found = list(zip(order, joined))
    return [*found, found[50], (None, joined[60]), (None, None), (None, "alone with no id")]


def test_components_match_a_comparison_of_all_pairs(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4).selectExpr("*", "1 as size", "'x' as node", "2 as label", "'y' as shingles")
    found = shingle_join.link_documents(frame)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((str(r[0]), r[1], str(r[2])) for r in found.collect()) == components(rows)


def test_tables_without_links(spark, rows):
    frame = spark.createDataFrame(rows[:5], SCHEMA)
    assert shingle_join.link_documents(frame.limit(0)).count() == 0
    assert sorted(tuple(r)[::2] for r in shingle_join.link_documents(frame).collect()) == sorted((i, i) for i, _ in rows[:5])
