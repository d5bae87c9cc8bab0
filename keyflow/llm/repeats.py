"""Long passages that stand in more than one document, removed from all but the first.

Every text is parsed by recompression: runs of a word and then, round after round, pairs of neighbouring
symbols become new symbols.  Whether a pair is joined depends on the two symbols alone, and a
symbol's name is a hash of its parts, so all tasks give equal passages equal symbols away from
their edges.  Spark finds the high-level symbols that several documents share; only windows all of
whose symbols are shared can repeat, and those are compared as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import lookup_side, spread, stored, table
from keyflow.llm.text import Words, expand, mix, rows, slices, span_hashes

WINDOW = 50
ROUNDS = 6
LONGEST = 20
SHORTEST_KEY = 6
FIRST, SECOND = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
ODD = np.uint64(0xE7037ED1A0B428DB)


class Symbols:
    """The parse of a slice of documents: each symbol's name, its words, and the words its forming depends on."""

    def __init__(self, words: Words):
        n = len(words.hashes)
        self.doc = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
        self.name, self.start, self.end = words.hashes, np.arange(n), np.arange(1, n + 1)
        self.since, self.until = self.start, self.end
        if n:
            self.join_runs()
            for k in range(ROUNDS):
                self.join_pairs(k)

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the words that the symbol before and after depends on begin and end; a text's edge counts as a word beyond it."""
        left, right = self.start - 1, self.end + 1
        same = self.doc[1:] == self.doc[:-1]
        left[1:][same], right[:-1][same] = self.since[:-1][same], self.until[1:][same]
        return left, right

    def join_runs(self) -> None:
        """A word that follows itself becomes one symbol with its repeats; only windows that see the whole run determine it."""
        left, right = self.neighbours()
        new = np.ones(len(self.name), bool)
        new[1:] = (self.name[1:] != self.name[:-1]) | (self.doc[1:] != self.doc[:-1])
        at = np.flatnonzero(new)
        count = np.diff(np.append(at, len(new)))
        name = self.name[at]
        self.name = np.where(count > 1, mix(name * FIRST + count.astype(np.uint64)), name)
        self.doc, self.start, self.end = self.doc[at], self.start[at], self.start[at] + count
        self.since, self.until = left[at], right[at + count - 1]

    def join_pairs(self, k: int) -> None:
        """Join each left-hand symbol with a right-hand one behind it; a hash of the name picks the hand."""
        right_hand = (mix(self.name ^ np.uint64(k + 1)) & np.uint64(1)).astype(bool)
        pair = (~right_hand[:-1] & right_hand[1:] & (self.doc[1:] == self.doc[:-1])
                & (self.end[1:] - self.start[:-1] <= LONGEST))
        left, right = self.neighbours()
        since = np.where(right_hand, np.minimum(self.since, left), self.since)
        until = np.where(right_hand, self.until, np.maximum(self.until, right))
        at = np.flatnonzero(pair)
        name, end = self.name.copy(), self.end.copy()
        name[at] = mix(self.name[at] * FIRST + self.name[at + 1] * SECOND + ODD)
        end[at] = self.end[at + 1]
        since[at], until[at] = np.minimum(self.since[at], self.since[at + 1]), np.maximum(self.until[at], self.until[at + 1])
        keep = np.ones(len(name), bool)
        keep[at + 1] = False
        self.name, self.doc, self.start, self.end = name[keep], self.doc[keep], self.start[keep], end[keep]
        self.since, self.until = since[keep], until[keep]


class Keys:
    """What must be shared for a window to repeat: the long symbols that it determines, or else the window itself."""

    def __init__(self, words: Words):
        self.at = words.windows(WINDOW)
        s = Symbols(words)
        used = (s.end - s.start >= SHORTEST_KEY) & (s.until - s.since <= WINDOW)
        self.name, self.doc, self.since, self.until = s.name[used], s.doc[used], s.since[used], s.until[used]
        self.size = len(words.hashes)
        bare = self.windows_with(np.ones(len(self.name), bool))[self.at] == 0
        self.bare = self.at[bare]
        self.bare_name = span_hashes(words.hashes, self.bare, self.bare + WINDOW)
        self.bare_doc = np.searchsorted(words.offsets, self.bare, "right") - 1

    def windows_with(self, chosen: np.ndarray) -> np.ndarray:
        """For each window start, how many of the chosen symbols the window determines."""
        edges = np.zeros(self.size + 2, np.int64)
        np.add.at(edges, np.maximum(self.until[chosen] - WINDOW, 0), 1)
        np.add.at(edges, self.since[chosen] + 1, -1)
        return np.cumsum(edges[:-1])


KEYS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64())])
PLACES = pa.schema([("one", pa.int64()), ("two", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("at", pa.list_(pa.int64()))])


def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys = Keys(Words(batch.column("text")))
        name, doc = np.append(keys.name, keys.bare_name), np.append(keys.doc, keys.bare_doc)
        first = np.unique(mix(name ^ ODD) + doc.astype(np.uint64), return_index=True)[1]
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        yield rows(KEYS, key=name[first], doc_id=ids[doc[first]])


def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows all of whose keys are shared, by two independent 64-bit hashes; ``at`` lists where a document has the window."""
    for batch in slices(batches):
        words = Words(batch.column("text"))
        keys = Keys(words)
        lists = batch.column("shared")
        shared_doc = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
        shared = np.unique(mix(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ ODD) + shared_doc.astype(np.uint64))

        def is_shared(name: np.ndarray, doc: np.ndarray) -> np.ndarray:
            return np.isin(mix(name ^ ODD) + doc.astype(np.uint64), shared)

        own = is_shared(keys.name, keys.doc)
        free = (keys.windows_with(~own)[keys.at] == 0) & (keys.windows_with(own)[keys.at] > 0)
        at = np.append(keys.at[free], keys.bare[is_shared(keys.bare_name, keys.bare_doc)])
        doc = np.searchsorted(words.offsets, at, "right") - 1
        one, two = span_hashes(words.hashes, at, at + WINDOW), span_hashes(mix(words.hashes ^ ODD), at, at + WINDOW)
        order = np.lexsort((two, one, doc))
        at, doc, one, two = at[order], doc[order], one[order], two[order]
        first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1]))[:len(at)])
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()), pa.array(at - words.offsets[doc], pa.int64()))
        doc_id, text_hash = (batch.column(name).to_numpy(zero_copy_only=False)[doc[first]] for name in ("doc_id", "text_hash"))
        yield rows(PLACES, one=one[first], two=two[first], doc_id=doc_id, text_hash=text_hash, at=lists)


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash`` of each document whose whole text also is that of a document with a smaller id."""
    texts = docs.select("doc_id", F.col("text_hash").alias("h"), F.crc32(F.col("text").cast("binary")).alias("c"), F.length("text").alias("n"))
    firsts = texts.groupBy("h", "c", "n").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    firsts = stored(firsts, "copied")
    return texts.join(lookup_side(firsts, F.lit(32)), ["h", "c", "n"]).where("doc_id > first").select("doc_id", F.col("h").alias("text_hash")).distinct()


def repeated_places(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where windows of ``WINDOW`` words of ``docs(doc_id, text, text_hash)`` repeat from a document with a smaller id.

    Returns ``doc_id, text_hash`` of later copies of whole texts, and these with ``at`` (array of first words of repeated
    windows) for the others.  Repeats inside one document, or between rows with the same id, do not count.  Null texts have no words.
    """
    docs = spread(docs)
    copies = stored(later_copies(docs), "copies")
    firsts = docs.join(lookup_side(copies, F.lit(16)), ["doc_id", "text_hash"], "left_anti")
    keys = stored(firsts.mapInArrow(list_keys, "key long, doc_id long"), "keys")
    shared = stored(keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key"), "shared")
    by_doc = stored(keys.join(lookup_side(shared, F.lit(8)), "key").groupBy("doc_id").agg(F.collect_set("key").alias("shared")), "shared")
    windows = stored(firsts.join(lookup_side(by_doc, 8 * F.size("shared")), "doc_id").select("doc_id", "text_hash", "text", "shared")
                     .mapInArrow(list_windows, "one long, two long, doc_id long, text_hash long, at array<long>"), "windows")
    first = (windows.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").drop("last"))
    again = windows.join(first, ["one", "two"]).where("doc_id > first")
    return copies, again.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"))


def cut_repeats(batches: Iterator[pa.RecordBatch], digest: bool) -> Iterator[pa.RecordBatch]:
    """Texts without the words that repeated windows cover; a text that loses nothing stays as it is."""
    for batch in slices(batches, "_text"):
        counts, removed, kept = [], [], []
        columns = (batch.column("_text"), batch.column("_copy").to_pylist(), batch.column("_at").to_pylist())
        for text, copy, at in zip(*columns, strict=True):
            text = text.as_buffer().to_pybytes()
            words = text.split()
            cover = np.zeros(len(words), bool)
            if copy and len(words) >= WINDOW:
                cover[:] = True
            elif at:
                starts = np.sort(np.array(at))
                gaps = np.minimum(np.diff(np.append(starts, starts[-1] + WINDOW)), WINDOW)
                cover[expand(starts, gaps)] = True
            n = int(cover.sum())
            counts.append(len(words))
            removed.append(n)
            left = [w for w, gone in zip(words, cover.tolist(), strict=True) if not gone] if n else words
            if digest:
                kept.append(hashlib.sha256(b" ".join(left)).hexdigest())
            else:
                kept.append((b" ".join(left) if n else text).decode())
        names = [n for n in batch.schema.names if n not in ("_text", "_copy", "_at")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in names), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=[*names, "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, digest: bool = False) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_words`` and ``n_removed``.

    Other columns stay, but for those with the names of the new ones.  What is left of a shortened text is joined by single spaces.
    With ``digest``, ``text`` is the SHA-256 of the kept words joined by single spaces.  A null id is
    smaller than all others.  Rows that share an id are judged each by its own text.
    """
    known = F.coalesce("doc_id", F.lit(-(1 << 63)))
    others = [f for f in docs.schema if f.name not in ("text", "n_words", "n_removed")]
    copies, places = repeated_places(docs.select(known.alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")))
    row = ["_id", "_hash"]
    places = stored(places, "repeats").toDF(*row, "_at")
    marked = (docs.select(known.alias("_id"), F.xxhash64("text").alias("_hash"), F.col("text").alias("_text"),
                          *(F.col(f"`{f.name}`").alias(f"_{k}") for k, f in enumerate(others)))
              .join(lookup_side(places, 4 * F.size("_at")), row, "left")
              .join(lookup_side(copies.toDF(*row).withColumn("_copy", F.lit(True)), F.lit(16)), row, "left"))
    schema = ", ".join([*(f"_{k} {f.dataType.simpleString()}" for k, f in enumerate(others)), "n_words long, n_removed long, text string"])
    cut = marked.drop(*row).select(*(f"_{k}" for k in range(len(others))), "_text", "_copy", "_at").mapInArrow(lambda b: cut_repeats(b, digest), schema)
    return cut.toDF(*(f.name for f in others), "n_words", "n_removed", "text")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, removed words and a checksum of what stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs, digest=True).withColumnRenamed("text", "kept_sha256")
