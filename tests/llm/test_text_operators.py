"""The text operators against plain versions of themselves, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from salesmart.llm import (
    decontaminate,
    html_templates,
    licenses,
    line_dedup,
    mixing,
    order_minhash,
    pitman_yor,
    quality,
    repeated_passages,
    token_shards,
)
from salesmart.llm.storage import DROP_SHUFFLES, materialize
from salesmart.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(rng, n):
    return " ".join("".join(rng.choice("abdeilmnorst") for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, periodic text, nulls and repeated rows."""
    rng = random.Random(5)
    texts = [made_up_words(rng, rng.randint(60, 200)) + "." for _ in range(30)]
    passage = made_up_words(rng, 40)
    texts += [texts[0], texts[0], texts[1].replace(texts[1].split()[9], "changed", 1)]
    texts += [f"{made_up_words(rng, 60)}\n{passage}\n{made_up_words(rng, 60)}" for _ in range(4)]
    texts += ["word " * 200, "|||| &&& ### " * 60, "", "Ä ß é 漢字 x", passage + "x\n" + passage, None]
    found = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or "")) for i, t in enumerate(texts)]
    return [*found, found[3], found[3], (None, texts[5], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).selectExpr("*", "'x' as size", "1 as n_words", "2 as label", "'k' as key")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_quality_measures_match_a_plain_count(docs, rows, empty):
    found = {r["doc_id"]: r for r in quality.judge_quality(docs, ["doc_id"]).where("doc_id is not null").collect()}
    for doc_id, text, *_ in rows:
        if doc_id is None:
            continue
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        row = found[doc_id]
        assert tuple(row[m] for m in quality.MEASURES) == expected
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])
    assert quality.judge_quality(docs, ["doc_id"]).count() == len(rows)
    assert quality.judge_quality(empty, ["doc_id"]).count() == 0
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_quality_votes_tell_symbol_junk_from_prose(spark):
    rng = random.Random(1)
    prose = [(i, made_up_words(rng, 120)) for i in range(60)]
    junk = [(100 + i, " ".join(w + "###" for w in made_up_words(rng, 120).split())) for i in range(12)]
    found = quality.judge_quality(spark.createDataFrame(prose + junk, "doc_id long, text string"), ["doc_id"]).collect()
    assert all(r["kept"] == (r["doc_id"] < 100) for r in found)


def test_contamination_matches_a_plain_search(spark, docs, rows, empty):
    texts = [t or "" for _, t, *_ in rows]
    items = [(1, " ".join(texts[2].split()[5:30])), (2, texts[33].split("\n")[1].upper()), (3, "漢字 X"), (4, None), (5, "?!"), (10, "word")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows = []
    for item, text in items:
        words = pattern.findall((text or "").translate(lower))
        width = min(13, len(words))
        windows += [(words[i : i + width], str(item)) for i in range(len(words) - width + 1) if width]
    found = {r["doc_id"]: r for r in decontaminate.contamination(docs, benchmark).where("doc_id is not null").collect()}
    for doc_id, text, *_ in rows:
        if doc_id is None:
            continue
        words = pattern.findall((text or "").translate(lower))
        hit, names = set(), set()
        for window, item in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    names.add(item)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected = (doc_id, len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words))
        assert tuple(found[doc_id]) == expected
    assert decontaminate.contamination(docs, benchmark).count() == len(rows)
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == decontaminate.contamination(docs, benchmark).where("not contaminated").count()


def test_words_are_counted_only_in_texts_with_hits(spark, docs):
    benchmark = spark.createDataFrame([(1, "word")], "item_id long, text string")
    plan = decontaminate.drop_contaminated(docs, benchmark)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join LeftOuter")
    assert "regexp_extract_all" in above and "regexp_extract_all" not in below


def test_mix_meets_its_targets(docs, rows, empty):
    found = mixing.mix_sources(docs, ["doc_id", "source"]).toPandas()
    sizes = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert len(found) == len(rows)
    assert sizes["target"].sum() == pytest.approx(sizes["size"].sum())
    assert (abs(sizes["taken"] - sizes["target"]) <= 4).all()
    assert (found["taken"] <= 3 * found["size"]).all()
    level = [sizes["target"].iloc[i] / w for i, w in enumerate((5, 2, 1, 5, 2)) if sizes["target"].iloc[i] < 2.99 * sizes["size"].iloc[i]]
    assert max(level) == pytest.approx(min(level))
    mixed = mixing.mixed_documents(docs)
    words = sum(len(WORD.findall(r["text"])) for r in mixed.collect())
    assert mixed.columns == docs.columns
    assert words == found["taken"].sum()
    assert mixing.mix_sources(empty, ["doc_id"]).count() == 0


@pytest.mark.parametrize("sorted_places", [10_000, 3, 0])
def test_passages_match_a_plain_search(docs, rows, empty, sorted_places):
    left = repeated_passages.remove_repeated_passages(docs, sorted_places=sorted_places)
    found = {r["doc_id"]: r for r in left.collect() if r["doc_id"] is not None}
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    seen = {(rows[-2][1] or "").encode()[i : i + 100] for i in range(len(rows[-2][1]) - 99)}  # null ids come first
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\x01" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        row = found[doc_id]
        assert (row["n_bytes"], row["n_removed"], bytes(row["kept"])) == (len(data), sum(gone), kept)
        assert row["n_spans"] == len(re.findall(b"\x01+", bytes(gone)))
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_first_digits_are_not_stored(docs, monkeypatch):
    stored = []
    monkeypatch.setattr(repeated_passages, "materialize", lambda frame, name: stored.append(name) or materialize(frame, name))
    repeated_passages.remove_repeated_passages(docs)
    assert stored == ["shared-digits", "common-digits", "repeats"]


def test_shuffle_files_go_once_a_result_is_written(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name and name.endswith(".data")}

    before = shuffled()
    written = materialize(spark.range(1000).repartition(3, "id"), "shuffled")
    for _ in range(50):  # Spark drops them in the background
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before
    assert written.count() == 1000
    assert spark.conf.get(DROP_SHUFFLES, None) is None


def test_first_digits_are_dealt_out_once(docs, monkeypatch):
    plans = {}

    def keep_plan(frame, name):
        plans[name] = frame
        return materialize(frame, name)

    monkeypatch.setattr(repeated_passages, "materialize", keep_plan)
    repeated_passages.remove_repeated_passages(docs)
    plan = plans["shared-digits"]._jdf.queryExecution().executedPlan().toString()
    dealt = {re.sub(r"#\d+L?|plan_id=\d+", "", line).strip(" +-:") for line in plan.splitlines() if "hashpartitioning(digit" in line}
    assert len(dealt) == 1 and "REPARTITION_BY_COL" in dealt.pop()
    pruned = [line for line in plan.splitlines() if "Generate explode(digits" in line]
    assert len(pruned) == 2 and all("[key#" in line for line in pruned)


def test_licences(spark, docs, empty):
    s = licenses.SENTENCES
    wrapped = "\n".join(["Copyright (c) 2020 A", s["mit-grant"].replace("software and", "software\nand"), "", s["mit-condition"], "", s["mit-warranty"]])
    bsd = "\n".join(["Intro", *(s[f"bsd-{x}"] for x in ("grant", "source", "binary"))])
    texts = [(1, wrapped), (2, bsd), (3, bsd + "\n" + s["bsd-names"]), (4, f"A line\n{s['cc-by-nc-short']}\n{s['apache-notice']}"), (5, None)]
    found = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"], 4: ["Apache-2.0", "CC-BY-NC-4.0"], 5: []}
    assert all(re.search(licenses.HINT[4:], text, re.I) or name in ("apache-copy", "mpl-notice") for name, text in s.items())
    assert licenses.find_licenses(docs).where("n_licenses > 0").count() == 0
    assert licenses.find_licenses(empty).count() == 0


def test_every_licence_is_found_in_its_own_wording(spark):
    texts = [(i, "\n\n".join(licenses.SENTENCES[x] for x in names)) for i, (names, _) in enumerate(licenses.RULES)]
    header = licenses.SENTENCES["mpl-notice"].replace("Public License", "Public\n * License")
    texts += [(100, f"/* {header} If a copy of the MPL was not distributed with this\n * file, You can obtain one."), (101, header.replace("2.0", "1.1"))]
    found = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {i: [name] for i, (_, name) in enumerate(licenses.RULES)} | {100: ["MPL-2.0"], 101: []}


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_and_keys_lose_no_close_line():
    rng = random.Random(2)
    for _ in range(2000):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(20, 32)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(b))
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        b = "".join(b)
        distance = plain_distance(a, b)
        assert min(line_dedup.edit_distance(a, b), 3) == min(distance, 3)
        if distance <= 2 and len(b) >= 20:
            meet = set(line_dedup.index_keys(a)) & set(line_dedup.probe_keys(b)) or set(line_dedup.index_keys(b)) & set(line_dedup.probe_keys(a))
            assert meet


def test_keys_of_lines_are_not_stored(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(line_dedup, "materialize", lambda frame, name: stored.append(frame.columns) or materialize(frame, name))
    lines = spark.createDataFrame([(1, "a line of over twenty letters"), (2, "a line of over twenty letter")], "id long, line string")
    assert [tuple(row) for row in line_dedup.link_lines(lines).collect()] == [(1, 2)]
    assert stored == [["a", "b"]]


def test_repeated_lines_go(spark, docs, rows, empty):
    line = "This line was made up for the test."
    texts = [(2, f"short\n{line}\nshort"), (1, f"{line}!\nother words stand on this line"), (3, f"{line[:-1]}\nshort"), (4, None)]
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert {k: r["text"] for k, r in found.items()} == {1: texts[1][1], 2: "short", 3: "", 4: ""}
    assert found[2]["n_links"] == 2
    assert line_dedup.drop_repeated_lines(docs).count() == len(rows)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_short_lines_go_only_if_equal(spark):
    texts = [(1, "Menu\n\nHome\n \nMenu"), (2, "Menu\n\nHomes\n \nHome")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_dropped"], r["n_links"]) for r in found} == {1: ("Menu\n\nHome\n ", 1, 0), 2: ("\nHomes\n ", 2, 0)}


def test_lines_with_other_numbers_are_no_copies(spark):
    lines = [f"Reading {i:04d} taken at noon today" for i in range(40)]  # made-up readings
    texts = [(1, "\n".join(lines)), (2, lines[7] + "!\n" + lines[8])]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: texts[0][1], 2: ""}


def test_page_text_without_template(spark):
    head = '<html><head><title>T</title></head><body><div><p>Our site is the best of all sites</p></div><div class="sidebar">side</div>'
    pages = [
        (i, f"http://a.example/{i}", f"{head}<main><h1>Title {i}</h1><p>Body &amp; soul\n {i}<p>second <b>bold</b> part</p></main><footer>f</footer>")
        for i in range(8)
    ]
    pages += [(20, "http://b.example/", "<nav>x</nav><article><header>H</header>only<br>text<div id=comments>c</div></article>"), (21, None, None), (22, "", "")]
    found = {r["page_id"]: r for r in html_templates.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3]["text"] == "Title 3\nBody & soul 3"  # the second paragraph is on every page, as the slogan is
    assert found[20]["text"] == "H\nonly\ntext"
    assert (found[21]["text"], found[22]["n_chars"]) == ("", 0)


def test_story_beside_articles_stays(spark):
    story = "The story stands in the main part of this page and is longer than each of the cards."
    cards = "".join(f"<article>Card {i} leads to another story</article>" for i in range(4))
    pages = [
        (1, None, f"<main><p>{story}</p></main><div>{cards}</div>"),
        (2, None, f"<main><p>{story}</p></main><aside>{cards}</aside>"),
        (3, None, f"<div>Top</div><article>{story}</article><aside><article>Card</article></aside>"),
    ]
    found = {r["page_id"]: r["text"] for r in html_templates.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1].split("\n") == [story, *(f"Card {i} leads to another story" for i in range(4))]
    assert (found[2], found[3]) == (story, story)


def test_headings_and_paragraphs_beside_an_article_stay(spark):
    body = "The story itself stands in the article element and is by far the longest part of the page."
    html = (
        "<h1>Title</h1><p class='lead'>Opening words.</p><div>Top</div><div class='site-footer'>Gone</div><div id='cookie-notice'>Gone</div>"
        f"<article><h2 id='chocolate-cookies'>Cookies</h2><h2 id='share-prices'>Prices</h2><p>{body}</p><div class='share-box'>Gone</div></article>"
    )
    odd = spark.createDataFrame([(1, None, html, "x"), (1, None, html, None)], "page_id long, url string, html string, text string")
    found = html_templates.extract_pages(odd)
    assert [r["text"] for r in found.collect()] == [f"Title\nOpening words.\nCookies\nPrices\n{body}"] * 2
    assert html_templates.extract_pages(odd.limit(0)).count() == 0


def test_texts_of_equal_length_have_different_subtree_hashes():
    pages = [html_templates.parse(f"<p>{i:012d}</p>") for i in range(100_000)]
    assert len({page.digest for page in pages}) == len(pages)


def test_near_duplicates(docs, rows, empty):
    found = order_minhash.near_duplicate_classes(docs).where("doc_id is not null").distinct().toPandas().set_index("doc_id")["class_id"]
    assert found[30] == found[31] == found[0] == 0
    assert found[32] == 1
    assert found[33] != found[34]
    assert found[5] == 5
    kept = order_minhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == order_minhash.near_duplicate_classes(docs).select("class_id", "class_size").distinct().count()
    assert order_minhash.near_duplicate_classes(empty).count() == 0


@pytest.mark.parametrize("few", [order_minhash.FEW, 1])
def test_near_duplicate_classes_equal_those_of_all_pairs(spark, monkeypatch, few):
    stored = []
    monkeypatch.setattr(order_minhash, "materialize", lambda frame, name: stored.append(name) or materialize(frame, name))
    monkeypatch.setattr(order_minhash, "FEW", few)
    rng = np.random.default_rng(11)
    base = [f"w{i}" for i in range(120)]  # made-up texts: copies of one, with words changed and some cut short
    texts = []
    for i in range(90):
        words = list(base[: 120 if i % 3 else 85])
        for at in rng.integers(0, len(words), i % 7):
            words[at] = f"x{at}-{rng.integers(0, 2)}"
        texts.append((i, " ".join(words)))
    values = [order_minhash.shingles(order_minhash.WordHashes().of(text)) for _, text in texts]
    expected = list(range(90))
    for i in range(90):
        for j in range(i):
            if expected[i] != expected[j] and order_minhash.aligned_similarity(values[i], values[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    found = order_minhash.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert 2 < len(set(expected)) < 90
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(expected))
    assert stored.count("near-links") == 2  # so few pairs are left that no further leaders are taken


def test_short_near_duplicates_meet(spark):
    texts = []
    for size in range(8, 14):
        words = [f"w{size}-{i}" for i in range(size)]  # made-up words
        texts += [(10 * size, " ".join(words)), (10 * size + 1, " ".join([*words, "more"]))]
    found = order_minhash.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i // 10 * 10 for i, _ in texts}


def test_word_hashes_follow_the_words_alone():
    texts = ["One two\u3000ONE\ta\x1cİx Σ ", "", " \n", "two ΑΣ\n\n\ud800 one a\0 a", "x" * 5000 + " two"]
    hashes = order_minhash.WordHashes()
    words = [text.lower().split() for text in texts]
    found = [values.tolist() for values in hashes.of_all(texts)]
    assert found == [[int(hashes.of(word)[0]) for word in text] for text in words]
    assert len({v for text in found for v in text}) == len({w for text in words for w in text})


def test_sketches_keep_the_smallest_shingles_in_order():
    rng = np.random.default_rng(4)
    for size in (1, 5, 6, 700):
        values = rng.integers(0, 2**63, size).astype(np.uint64)
        chosen = [np.sort(np.argsort(values * seed)[: order_minhash.MINIMA]) for seed in order_minhash.SEEDS]
        expected = order_minhash._in_order(np.arange(order_minhash.SKETCHES, dtype=np.uint64), values[np.stack(chosen)])
        assert order_minhash.sketches(values).tolist() == expected.tolist()


def test_alignment_equals_a_plain_table():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a = rng.integers(0, 50, rng.integers(20, 60)).astype(np.uint64)
        b = np.delete(a, rng.integers(0, len(a), 3))
        b[rng.integers(0, len(b), 2)] = 99
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        similarity = table[-1, -1] / (len(a) + len(b) - table[-1, -1])
        assert order_minhash.aligned_similarity(a, b) == pytest.approx(similarity if similarity >= 0.8 else 0)


def test_token_shards_round_trip(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    shards = token_shards.write_shards(docs, scratch_path(spark, "shards"), file)
    found = token_shards.read_shards(shards).orderBy("start").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for row, (doc_id, text, *_) in zip(found, ordered, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    read = [ids for s in shards.collect() for ids in token_shards.Shard(s["path"]).ids_of(3)]
    assert len(read) == 3 and tokenizer.decode(read[0][:-1].tolist()) == rows[3][1]
    assert not [ids for s in shards.collect() for ids in token_shards.Shard(s["path"]).ids_of(12345)]
    assert token_shards.encode_documents(empty, file).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(0).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(token_shards.PerfectHash.build(keys).numbers(keys)) == list(range(5000))


def test_word_encoder_equals_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_shards.WordEncoder(f.read())
    rng = random.Random(4)
    for _ in range(500):
        text = "".join(rng.choice(["a", "It's", "1", "!", " ", "  ", "\n", "\t", "é", "　", "\x1c", "<|endoftext|>"]) for _ in range(12))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.id_type).tolist() == ids


def test_words_are_cut_where_the_tokenizer_cuts_them():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_shards.WordEncoder(f.read())
    rng = random.Random(4)
    for size in range(3000):
        text = "".join(rng.choice(["a", "It's", "1", "!", " ", " ", "\n", "é", "\0"][: 8 + size % 2]) for _ in range(size % 10))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.id_type).tolist() == ids
    assert encoder.pieces("One two\nthree") == ["One", " two", "\nthree"]


def test_language_scores(spark, docs, rows, empty):
    found = {r["doc_id"]: r for r in pitman_yor.score_documents(docs).collect() if r["doc_id"] is not None}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [(i, [*WORD.findall((t or "").translate(lower)), None]) for i, t, *_ in rows]
    held_out = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in tokens}
    counts = Counter(w for i, words in tokens if not held_out[i] for w in words)
    total, types = counts.total(), len(counts)
    for doc_id, words in tokens:
        if doc_id is not None:
            row = found[doc_id]
            known = sum(counts[w] > 0 for w in words)
            assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held_out[doc_id], len(words), known, total)
            assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words))
            assert row["score"] < 0
    assert pitman_yor.score_documents(empty).count() == 0


def test_predictions_sum_to_one_in_every_context(spark):
    rng = random.Random(8)
    found = {(w, c): rng.randint(1, 40) for w in range(400) for c in range(3) if rng.random() < 0.5}
    # Words from 200 on are rare, and so is the last context, which is numbered after them; word 400 never occurs.
    pairs = [(c if c < 2 else 401, w, found.get((w, c), 0)) for c in range(3) for w in range(401)]
    context, word, count = np.array(pairs).T
    values = {"context": context.astype(np.int32), "word": word.astype(np.int32), "count": count, "at_home": np.ones(202, bool)}
    row = {"task": 0, **{name: pitman_yor.pack(x) for name, x in values.items()}}
    seen = np.array([count[context == c].sum() for c in range(200)])
    cells = spark.createDataFrame([row], "task int, context binary, word binary, count binary, at_home binary")
    samples = pitman_yor.fit(cells, seen, 400, 0.5)
    chance, _ = pitman_yor.Cells(row, 200).predict(samples)
    assert (chance > 0).all()
    for total in chance.reshape(3, 401).sum(1):
        assert total == pytest.approx(1, abs=1e-6)


def test_an_uncommon_word_foretells_the_next(spark):
    rng = random.Random(4)
    # Made-up texts of 300 pairs of words that always stand together.
    texts = [(i, " ".join(f"left{n} right{n}" for n in rng.choices(range(300), k=60))) for i in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    held_out = [r for r in pitman_yor.score_documents(docs).collect() if r["held_out"]]
    assert sum(r["score"] for r in held_out) > 0.6 * sum(r["base_score"] for r in held_out)


def test_scores_do_not_depend_on_how_rows_and_words_are_dealt_out(spark, docs, monkeypatch):
    def scores(frame):
        return pd.DataFrame([r.asDict() for r in pitman_yor.score_documents(frame).where("doc_id is not null").collect()]).sort_values(["doc_id", "score"])

    once, again = scores(docs), scores(docs.repartition(5))
    assert np.allclose(once["score"], again["score"], rtol=1e-5)
    monkeypatch.setattr(pitman_yor, "COMMON", 20)
    monkeypatch.setattr(pitman_yor, "TASK_TOKENS", 500)
    dealt = scores(docs)
    assert np.array_equal(once["n_known"], dealt["n_known"])
    assert np.allclose(once["base_score"], dealt["base_score"])
    assert dealt["score"].sum() == pytest.approx(once["score"].sum(), rel=0.02)
