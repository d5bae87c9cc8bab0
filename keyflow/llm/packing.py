"""Token sequences of a fixed length with little padding, packed best fit first.

Documents longer than a window are first cut into full windows.  What is left of
each document is packed in decreasing length: each piece goes to the open window
that it fills most tightly, found by a segment tree over remaining capacities.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import spread, stored, table
from keyflow.llm.text import Words, expand, rows, slices

WINDOW = 2048
END_ID = 1
CELL_PIECES = 2048
KEPT_WORDS = 1 << 19

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64())])
PIECES_SQL = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def letters(raw: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text belong to a letter of ASCII or Latin-1 (0xC3 leads; times and division signs are none)."""
    found = ((raw | 32) >= 97) & ((raw | 32) <= 122)
    lead = np.flatnonzero(raw == 0xC3)
    lead = lead[(raw[lead + 1] | 32) != 0xB7]
    found[lead], found[lead + 1] = True, True
    return found


class WordTokenizer:
    """Token ids of whole texts from a vocabulary that never joins letters with other characters.

    Texts are cut where letters meet ASCII digits or punctuation, each distinct part is encoded once and kept by
    its hash, and texts are then put together from kept ids.  Parts of plain letters go straight to the
    model; all others through the whole tokenizer, which may split them further.
    The vocabulary must ignore case.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        shown = ByteLevel(add_prefix_space=False, use_regex=False)
        self.shown = {c: shown.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile(b"|".join(re.escape(t.content.encode()) for t in added) or b"(?!)")
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def cuts(self, raw: np.ndarray) -> np.ndarray:
        """Where a part starts.  An apostrophe stays with the letters behind it; a special token is one part."""
        letter = letters(raw)
        other = (raw < 128) & ~letter
        new = np.zeros(len(raw) + 1, bool)
        new[1:-1] = (letter[:-1] & other[1:]) | (other[:-1] & letter[1:] & (raw[:-1] != ord("'")))
        for found in self.special.finditer(raw):
            new[found.start():found.end()] = False
            new[[found.start(), found.end()]] = True
        return new[:-1]

    def encode_plain(self, parts: list[bytes]) -> list[list[int]]:
        """Ids of parts that consist of letters only."""
        text = b"\n".join(parts).decode().lower().translate(self.shown)
        return [[t.id for t in self.model.tokenize(part)] for part in text.split("\n")] if parts else []

    def encode_any(self, parts: list[bytes]) -> list[list[int]]:
        found = self.tokenizer.encode_batch([part.decode() for part in parts], add_special_tokens=False)
        return [e.ids for e in found]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and each text's bounds in them; every text ends with ``END_ID``."""
        words = Words(texts, lower=True, cuts=self.cuts)
        distinct, where, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KEPT_WORDS:
            self.clear()
        keys = distinct.tolist()
        new = np.array([i for i, h in enumerate(keys) if h not in self.known], np.int64)
        if len(new):
            raw, start, end = words.raw.tobytes(), words.starts[where[new]], words.ends[where[new]]
            upto = np.concatenate([[0], np.cumsum(letters(words.raw))])
            plain = upto[end] - upto[start] == end - start
            parts = [[raw[a:b] for a, b in zip(start[of].tolist(), end[of].tolist(), strict=True)] for of in (plain, ~plain)]
            found = self.encode_plain(parts[0]) + self.encode_any(parts[1])
            counts = np.array([len(ids) for ids in found])
            added = distinct[np.append(new[plain], new[~plain])].tolist()
            self.known.update(zip(added, range(len(self.counts), len(self.counts) + len(new)), strict=True))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.append(self.counts, counts)
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))
        entry = np.array([self.known[h] for h in keys], np.int64)[inverse] if keys else np.zeros(0, np.int64)
        counts = self.counts[entry]
        sums = np.concatenate([[0], np.cumsum(counts)])
        ends = sums[words.offsets[1:]]
        return np.insert(self.ids[expand(self.starts[entry], counts)], ends, END_ID), np.concatenate(
            [[0], ends + np.arange(1, len(ends) + 1)])


@cache
def tokenizer_of_process(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(path)


def cut(tokenizer_file: str, window: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Batches of documents to batches of their pieces."""
    schema = PIECES.append(pa.field("ids", pa.binary())) if with_ids else PIECES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of_process(tokenizer_file)
        for batch in slices(batches):
            ids, bounds = tokenizer.encode(batch.column("text"))
            counts = np.diff(bounds)
            pieces = -(-counts // window)
            doc = np.repeat(np.arange(len(counts)), pieces)
            start = expand(np.zeros(len(counts), np.int64), pieces) * window
            length = np.minimum(window, counts[doc] - start)
            first = bounds[doc] + start
            data = ids.astype("<u4").tobytes()
            parts = [data[4 * a:4 * (a + n)] for a, n in zip(first.tolist(), length.tolist(), strict=True)]
            more = {"ids": parts} if with_ids else {}
            yield rows(schema, doc_id=batch.column("doc_id").take(pa.array(doc)), start=start, length=length,
                       ids_crc32=np.array([zlib.crc32(x) for x in parts], np.int64), doc_tokens=counts[doc], **more)

    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut each document into windows and a rest.

    A null or empty text is just the end id.  ``ids`` (little-endian 32-bit ids) comes on request.
    """
    return spread(docs.select("doc_id", "text")).mapInArrow(
        cut(tokenizer_file, window, with_ids), PIECES_SQL + ", ids binary" * with_ids)


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that counts them."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.stacks: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, capacity: int, number: int) -> None:
        self.stacks[capacity].append(number)
        self.add(capacity, 1)

    def add(self, capacity: int, n: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += n
            node >>= 1

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least capacity that still holds ``length``."""
        node, tree = length + self.leaves, self.tree
        while not tree[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self.add(capacity, -1)
        return capacity, self.stacks[capacity].pop()


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset for each length, placed in decreasing order; ties by position."""
    open_windows, used = OpenWindows(window), 0
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_windows.tightest(length)
        if found is None:
            found, used = (window, used), used + 1
        number[i], offset[i] = found[1], window - found[0]
        if found[0] > length:
            open_windows.put(found[0] - length, found[1])
    return number, offset


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with ``doc_id, start, length``.

    Pieces are dealt by hash into cells of about ``CELL_PIECES`` and packed cell by cell; a cell leaves
    only its last windows part-filled, well under a thousandth of its tokens.
    """
    cells = pieces.count() // CELL_PIECES + 1
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def one(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["doc_id", "start"], kind="stable")
        number, offset = best_fit(cell["length"].to_numpy(), window)
        return cell.drop(columns="_cell").assign(sequence_id=(key[0] << 32) + number, offset=offset)

    return (spread(pieces).withColumn("_cell", F.pmod(F.xxhash64("doc_id", "start"), F.lit(cells)))
            .groupBy("_cell").applyInPandas(one, schema))


def packed_sequences(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """The packed training sequences: ``sequence_id, n_tokens, input_ids, doc_ids, lengths``.

    ``doc_ids`` and ``lengths`` list the pieces in order, for attention masks that stop at document bounds.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, window, True).withColumn("piece", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("piece", "doc_id", "start", "length"), window).select("piece", "sequence_id", "offset")
    part = F.struct("offset", "doc_id", "length", "ids")
    parts = pieces.join(places, "piece").groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("p"))
    return parts.select("sequence_id", F.aggregate("p", F.lit(0).cast("long"), lambda n, x: n + x["length"]).alias("n_tokens"),
                        F.array_join(F.transform("p.ids", F.hex), "").alias("_hex"), F.col("p.doc_id").alias("doc_ids"),
                        F.col("p.length").alias("lengths")).withColumn("input_ids", F.unhex("_hex")).drop("_hex")


def vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in packed sequences of at most ``WINDOW`` tokens."""
    return pack(stored(token_pieces(table(spark, data_dir, "documents"), vocabulary()), "pieces"))
