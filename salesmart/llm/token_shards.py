"""Token-id shards with a minimal perfect hash index for access by document id.

Documents are sorted by id over many tasks.  Each task encodes its range and
writes two files: the raw token ids (``.ids``, little-endian unsigned integers
of 16 bits where the vocabulary allows, else 32) and an index (``.npz``).  The index maps a document id to its record through a
minimal perfect hash, so it stores one slot per document and no keys beyond a
32-bit fingerprint that turns away ids that are not in the shard.
"""

from __future__ import annotations

import functools
import io
import itertools
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import materialize
from salesmart.session import scratch_path

END_ID = 2
READ_IDS = 4_000_000
SHARD = "shard int, path string, n_documents long, n_ids long"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys (the splitmix64 finalizer)."""
    x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps each of ``n`` distinct keys to its own number below ``n``.

    Level by level, keys that fall alone on a bit claim it and the others try
    the next, smaller level; a key's number is the rank of its bit.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        counts = np.bitwise_count(words).astype(np.int64)
        self.ranks = np.concatenate([[0], np.cumsum(counts)])
        self.bases = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, words, left = [], [], keys.astype(np.uint64)
        while len(left):
            size = 64 * (2 * len(left) // 64 + 1)
            at = (_mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.empty(0, "<u8"), *words]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key; a foreign key gets -1 or any key's number."""
        keys = keys.astype(np.uint64)
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64) + self.bases[level]
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.ranks[at >> 6] + below)[hit]
            left = left[~hit]
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys.astype(np.uint64), 1 << 20) >> np.uint64(32)).astype(np.uint32)


def _open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:/"):
        uri = uri[len("file:") :]
    uri = "/" + uri.lstrip("/") if uri.startswith("/") else uri
    return pyarrow.fs.FileSystem.from_uri(uri)


class Shard:
    """Read one shard: ``ids_of`` one document, or all ``records`` in order."""

    def __init__(self, path: str):
        self.files, self.path = _open_folder(path)
        with self.files.open_input_file(self.path + ".npz") as f:
            index = np.load(io.BytesIO(f.read()))
        self.starts, self.doc_ids, self.known = index["starts"], index["doc_ids"], index["known"]
        self.fingerprints, self.first, self.copies = index["fingerprints"], index["first"], index["copies"]
        self.hash = PerfectHash(index["sizes"], index["words"])
        self.id_type = np.dtype(f"<u{int(index['id_bytes'])}")

    def find(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First record and number of records of each id; none for ids that are not here."""
        slots = self.hash.numbers(doc_ids.view(np.uint64))
        if not len(self.first):
            return np.zeros(len(doc_ids), np.int64), np.zeros(len(doc_ids), np.int64)
        here = (slots >= 0) & (self.fingerprints[slots] == _fingerprints(doc_ids.view(np.uint64)))
        return np.where(here, self.first[slots], 0), np.where(here, self.copies[slots], 0)

    def ids_of(self, doc_id: int) -> list[np.ndarray]:
        """The token ids of every document with this id, read straight from their place."""
        first, copies = (int(x[0]) for x in self.find(np.array([doc_id], np.int64)))
        with self.files.open_input_file(self.path + ".ids") as f:
            return [self._read(f, int(self.starts[r]), int(self.starts[r + 1])) for r in range(first, first + copies)]

    def _read(self, f: pyarrow.NativeFile, low: int, high: int) -> np.ndarray:
        width = self.id_type.itemsize
        return np.frombuffer(f.read_at(width * (high - low), width * low), self.id_type).astype("<u4")

    def records(self) -> Iterator[pd.DataFrame]:
        """Every document's id, start, length and checksum of ids, a few million ids at a time."""
        first, _ = self.find(self.doc_ids)
        numbers = np.arange(len(self.doc_ids))
        # Equal ids stand together: a record is its id's first one plus its place among them.
        place = numbers - np.searchsorted(self.doc_ids[self.known], self.doc_ids) - (~self.known).sum()
        numbers = np.where(self.known, first + place, numbers)
        with self.files.open_input_file(self.path + ".ids") as f:
            low = 0
            while low < len(numbers):
                high = max(low + 1, int(np.searchsorted(self.starts, self.starts[low] + READ_IDS, "right")) - 1)
                base = int(self.starts[low])
                data = memoryview(self._read(f, base, int(self.starts[high]))).cast("B")
                rows = numbers[low:high]
                starts, ends = self.starts[rows], self.starts[rows + 1]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(self.doc_ids[low:high], "Int64").copy(),
                        "known": self.known[low:high],
                        "start": starts,
                        "n_tokens": ends - starts,
                        "ids_crc32": [zlib.crc32(data[4 * (a - base) : 4 * (b - base)]) for a, b in zip(starts, ends)],
                    }
                )
                low = high


class WordEncoder:
    """Encode texts with a byte-level BPE tokenizer, each distinct word only once.

    Such a tokenizer never joins a word with the white space after it, so a
    text's ids are those of its pieces, each a word with the spaces and line
    breaks before it.  Texts with other white space are encoded whole, and so are
    those that spell out a special token, which gives its one id.
    """

    PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
    RUNS = ["".join(run) for run in itertools.product(" \n", repeat=3)]
    OTHER_SPACES = [chr(code) for code in range(0x3001) if re.match(r"[^\S \n]", chr(code))]
    MAX_WORDS = 1_500_000

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.whole = [*self.OTHER_SPACES, *(token.content for token in self.tokenizer.get_added_tokens_decoder().values())]
        self.id_type = np.dtype("<u2" if max(self.tokenizer.get_vocab().values(), default=0) < 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}

    @staticmethod
    @functools.lru_cache(maxsize=1)
    def shared(tokenizer_json: str) -> WordEncoder:
        """One encoder for all tasks of a Python worker, so that later tasks find most words known."""
        return WordEncoder(tokenizer_json)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, self.id_type).tobytes() for encoding in found]

    def pieces(self, text: str) -> list[str]:
        """Parts of ``text`` that can be encoded one by one.

        The last white space before a word always stands apart from what is
        before it, so a plain split will do unless white space comes in longer
        runs or ends the text.
        """
        if "\0" in text or text[-2:].isspace() or any(run in text for run in self.RUNS):
            return self.PIECE.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as bytes, each id of ``id_type``."""
        if any(part in text for part in self.whole):
            return self._encode([text])[0]
        if len(self.words) > self.MAX_WORDS:
            self.words.clear()
        pieces = self.pieces(text)
        ids = list(map(self.words.get, pieces))
        if None in ids:
            new = list({piece for piece, known in zip(pieces, ids) if known is None})
            self.words.update(zip(new, self._encode(new)))
            ids = map(self.words.__getitem__, pieces)
        return b"".join(ids)


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` in ascending ``doc_id`` order into shards under ``folder``; return one row per shard.

    ``doc_id`` must be an integer.  A null text counts as empty; documents
    without an id come first and are not in the index; repeated ids keep all
    their records, side by side.  An empty table gives no shards.  A task that
    is run again writes files of its own, and only those of tasks that
    finished are listed in the result.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.shared(tokenizer_json)
        end, width = np.array([end_id], encoder.id_type).tobytes(), encoder.id_type.itemsize
        files, root = _open_folder(folder)
        name = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        doc_ids, known, lengths, out = [], [], [], None
        for batch in batches:
            if out is None and len(batch):
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{name}.ids")
            known.append(batch["doc_id"].notna().to_numpy())
            doc_ids.append(batch["doc_id"].fillna(0).to_numpy(np.int64))
            for text in batch["text"]:
                ids = encoder.encode(text) + end
                out.write(ids)
                lengths.append(len(ids) // width)
        if out is None:
            return
        out.close()
        doc_ids, known = np.concatenate(doc_ids), np.concatenate(known)
        keys, first, copies = np.unique(doc_ids[known], return_index=True, return_counts=True)
        table = PerfectHash.build(keys.view(np.uint64))
        slots = np.argsort(table.numbers(keys.view(np.uint64)))
        index = io.BytesIO()
        np.savez(
            index,
            id_bytes=width,
            starts=np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64),
            doc_ids=doc_ids,
            known=known,
            sizes=table.sizes,
            words=table.words,
            fingerprints=_fingerprints(keys.view(np.uint64))[slots],
            first=first[slots] + (~known).sum(),
            copies=copies[slots],
        )
        with files.open_output_stream(f"{root}/{name}.npz") as f:
            f.write(index.getvalue())
        yield pd.DataFrame(
            {"shard": [TaskContext.get().partitionId()], "path": [f"{folder}/{name}"], "n_documents": [len(known)], "n_ids": [sum(lengths)]}
        )

    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    )
    return materialize(ordered.mapInPandas(write, SHARD), "shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """Read the shards back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document.

    ``start`` counts the ids of all documents before it, over all shards.
    """
    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")  # one row per shard
    placed = shards.select("path", before.alias("before"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, offset in zip(batch["path"], batch["before"]):
                for rows in Shard(path).records():
                    rows["start"] += offset
                    rows["doc_id"] = rows["doc_id"].where(rows.pop("known"))
                    yield rows

    spread = placed.coalesce(1).repartition(max(1, shards.count()))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as shards in the session's shared folder and return what the files hold."""
    return read_shards(write_shards(docs, scratch_path(docs.sparkSession, "token-shards"), tokenizer_file))
