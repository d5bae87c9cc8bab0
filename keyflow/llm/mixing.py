"""A training mix of sources at target weights, drawn block by block.

Each source's documents lie end to end on a line of words, cut into blocks of a fixed
length.  The mix is a list of slots; every slot takes one block.  Output shards
draw how many slots each source gets, and a pseudorandom permutation of a source's
block numbers decides which block a slot takes, so the order needs no sort or
shuffle of the text and any slot can be computed on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import running_start, spread, stored, table
from keyflow.llm.text import mix

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 256
SHARDS = 64
#: Slots that one task draws at most; a slot is a block of words.
SLOT_RANGE = 1 << 20


def targets(sizes: list[int], weights: list[float], most: int = MOST_REPEATS) -> list[float]:
    """Share the total size by weight; no target exceeds ``most`` times its source's size.

    What a full source cannot take is shared again among the others.
    """
    left, result = set(range(len(sizes))), [0.0] * len(sizes)
    while left:
        rest = sum(sizes) - sum(most * sizes[i] for i in range(len(sizes)) if i not in left)
        unit = rest / sum(weights[i] for i in left)
        full = {i for i in left if unit * weights[i] > most * sizes[i]}
        for i in left:
            result[i] = float(most * sizes[i]) if i in full else unit * weights[i]
        if not full:
            break
        left -= full
    return result


def shard_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Multinomial source counts for every shard, drawn from what each source has left.

    So every shard is a random sample of the mix, and over all shards each source gets
    exactly its slots.
    """
    rng, left = np.random.default_rng(seed), slots.copy()
    counts = np.zeros((shards, len(slots)), np.int64)
    for k in range(shards):
        want = int(left.sum()) // (shards - k)
        while want:
            draw = np.minimum(rng.multinomial(want, left / left.sum()), left)
            counts[k] += draw
            left -= draw
            want -= int(draw.sum())
    return counts


def permute(positions: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)``: a Feistel network, repeated until inside the range."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    result = positions.astype(np.uint64)
    todo = np.arange(len(result))
    while len(todo):
        left, right = result[todo] >> half, result[todo] & mask
        for k in range(4):
            left, right = right, left ^ (mix(right + np.uint64((seed * 4 + k) * 0x9E3779B97F4A7C15 % 2**64)) & mask)
        result[todo] = (left << half) | right
        todo = todo[result[todo] >= size]
    return result.astype(np.int64)


def taken_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The slots of each row, a range of one source's slots in one shard: which block each takes, in which pass, and how many words of it."""
    step = 1 << 16
    for frame in frames:
        for r in frame.itertuples():
            for first in range(r.first_slot, r.first_slot + r.slots, step):
                slot = np.arange(first, min(first + step, r.first_slot + r.slots))
                turn, place = np.divmod(slot, r.blocks)
                block = place.copy()
                for t in np.unique(turn):  # the short last block keeps the last place
                    own = (turn == t) & (place < r.blocks - 1)
                    block[own] = permute(place[own], r.blocks - 1, r.seed + int(t))
                words = np.minimum(r.block_words, r.size - block * r.block_words)
                words = np.where(slot == r.last_slot, np.minimum(words, r.last_words), words)
                yield pd.DataFrame({"source_no": r.source_no, "block": block, "pass": turn, "words": words,
                                    "shard": r.shard, "place": mix(slot.astype(np.uint64) + np.uint64(r.seed)).view(np.int64)})


def mixed_pieces(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, shards: int = SHARDS
                 ) -> tuple[DataFrame, DataFrame]:
    """Lay out ``docs(source, doc_id, size, ...)`` and draw the mix.

    Returns the documents with ``source_no, source_size, target, start`` (a document's start on its source's
    line), and the pieces of documents that the mix takes:
    ``source_no, start, pass, from_word, n_words, shard, place``; the training order of a
    shard is by ``place``.  Sources are ordered by code point, null last, with the
    weights ``WEIGHTS`` in turn; the driver holds one row for each source.  Sources without
    words and documents without words take no part; an empty table gives empty results.
    """
    spark = docs.sparkSession
    found = sorted(((r["source"], int(r["n"] or 0)) for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                   key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [n for _, n in found]
    goal = targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(found))])
    sources = spark.createDataFrame([(i, s, n, t) for i, ((s, n), t) in enumerate(zip(found, goal, strict=True))],
                                    "source_no int, _source string, source_size long, target double")
    docs = docs.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    docs = running_start(docs, "source_no", F.col("size"), "start", "doc_id")

    blocks = [-(-n // block_words) for n in sizes]
    slots, last = [], []
    for n, b, t in zip(sizes, blocks, goal, strict=True):
        full, rest = divmod(round(t), n) if n else (0, 0)
        slots.append(full * b + -(-rest // block_words))
        last.append(rest % block_words or block_words)
    counts = shard_counts(np.array(slots, np.int64), shards, seed)
    first = np.cumsum(counts, axis=0) - counts
    draws = [(k, i, int(first[k, i]), int(counts[k, i]), blocks[i], sizes[i], slots[i] - 1, last[i], block_words,
              seed + 1000 * (i + 1)) for k in range(shards) for i in range(len(found)) if counts[k, i]]
    draws = spark.createDataFrame(draws, "shard int, source_no int, first_slot long, slots long, blocks long, size long, "
                                         "last_slot long, last_words long, block_words long, seed long")
    end = F.col("first_slot") + F.col("slots")
    draws = (draws.withColumn("end", end).withColumn("first_slot", F.explode(F.sequence("first_slot", end - 1, F.lit(SLOT_RANGE))))
             .withColumn("slots", F.least(F.lit(SLOT_RANGE), F.col("end") - F.col("first_slot"))).drop("end"))
    tasks = shards + sum(slots) // SLOT_RANGE
    taken = spread(draws.repartition(tasks, "source_no", "first_slot")).mapInPandas(
        taken_blocks, "source_no int, block long, pass long, words long, shard int, place long")

    size, start = F.col("size"), F.col("start")
    cut = docs.where("size > 0").select("source_no", "start", "size", F.explode(F.sequence(
        F.floor(start / block_words), F.floor((start + size - 1) / block_words))).alias("block"))
    begin = F.greatest(start, F.col("block") * block_words)
    end = F.least(start + size, F.col("block") * block_words + F.col("words"))
    pieces = (cut.join(taken, ["source_no", "block"])
              .select("source_no", "start", "pass", (begin - start).alias("from_word"), (end - begin).alias("n_words"),
                      "shard", "place").where("n_words > 0"))
    return docs, pieces


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as documents: one row for each document and pass that takes words of it.

    ``docs`` needs ``source, doc_id, text``; all its columns stay, whatever their names.  A document taken whole keeps its
    text unchanged; of others the taken words stay, in order, joined by single spaces.
    """
    laid, pieces = mixed_pieces(docs.select(F.struct("*").alias("row"), "source", "doc_id", word_count().alias("size")), seed)
    copies = pieces.groupBy("source_no", "start", "pass").agg(
        F.sum("n_words").alias("_taken"), F.array_sort(F.collect_list(F.struct("from_word", "n_words"))).alias("_spans"))
    words = F.filter(F.split("row.text", GAP), lambda w: w != "")
    part = F.array_join(F.flatten(F.transform("_spans", lambda s: F.slice(words, s["from_word"] + 1, s["n_words"]))), " ")
    text = F.when(F.col("_taken") == F.col("size"), F.col("row.text")).otherwise(part)
    return laid.where("size > 0").join(copies, ["source_no", "start"]).select(
        *((text if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns))


def word_count():
    """Number of words of ``text``, separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's size and target and the number of its words that the mix takes.

    A source's taken words equal its target, rounded; repeats count each time.
    """
    docs = stored(table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size")), "sizes")
    laid, pieces = mixed_pieces(docs)
    taken = pieces.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    filled = laid.where("size > 0").join(taken, ["source_no", "start"], "left")
    empty = laid.where("size = 0").withColumn("taken", F.lit(0))
    return filled.unionByName(empty).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
