"""Exact nearest vectors by inner product, with bounds that get finer step by step.

For equally long vectors a high inner product is a small distance.  Cut into segments of length L, two vectors
are at least as far apart as their segments' means and deviations say: the squared distance
is at least the sum of L * ((difference of means)**2 + (difference of deviations)**2).  In terms of inner products
the bound is itself an inner product of short vectors, so a block of queries meets a block of
candidates in a few small matrix products, coarse segments first; only candidates that may
still be among some query's best are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import spread, stored, table

RESOLUTIONS = (4, 16)
QUERY_BLOCK = 1024
BLOCK = 4096
#: Groups of candidate blocks that meet a query block in different tasks.
LANES = 8
#: Largest sums that 64-bit floats still hold exactly.
EXACT = 2.0**53


def packed(width: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows ``vec_id, v`` to blocks of up to ``size`` rows; shorter vectors are filled up with zeros."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), size):
                batch = whole.slice(k, size)
                lists = batch.column("v")
                counts = np.diff(lists.offsets.to_numpy())
                matrix = np.zeros((len(batch), width), np.int64)
                matrix[np.arange(width) < counts[:, None]] = lists.flatten().to_numpy()
                ids = batch.column("vec_id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary())],
                                                 ["ids", "vectors"])

    return run


def summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of a matrix's segments, scaled so that inner products bound those of the rows."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    scale = np.sqrt([p.shape[1] for p in parts])
    return np.c_[np.stack([p.mean(1) for p in parts], 1) * scale, np.stack([p.std(1) for p in parts], 1) * scale]


class Best:
    """The ``k`` best candidates so far of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.summaries = [summary(vectors.astype(float), s) for s in RESOLUTIONS]
        self.least = np.full(len(ids), -np.inf)
        self.found = np.zeros((3, 0), np.int64)  # query row, candidate, score

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        floats = vectors.astype(float)
        for segments, own in zip(RESOLUTIONS, self.summaries, strict=True):
            bound = own @ summary(floats, segments).T
            hopeful = (bound * (1 + 1e-9) + 1e-6 * (1 + np.abs(bound)) >= self.least[:, None]).any(0)
            ids, vectors, floats = ids[hopeful], vectors[hopeful], floats[hopeful]
        if not len(ids):
            return
        largest = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        score = self.vectors.astype(float) @ floats.T if largest < EXACT else self.vectors @ vectors.T
        allowed = self.ids[:, None] != ids
        if len(ids) > self.k:
            ranked = np.where(allowed, score, -np.inf)
            self.least = np.maximum(self.least, np.partition(ranked, -self.k, axis=1)[:, -self.k])
        q, c = np.nonzero(allowed & (score >= self.least[:, None]))
        found = np.c_[self.found, np.stack([q, ids[c], score[q, c].astype(np.int64)])]
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.k]
        full = self.found[:, place[place < self.k] == self.k - 1]
        self.least[full[0]] = full[2]


def search(k: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of a query block and a candidate block, sorted by query block, to each query's best."""
    def matrix(x: pa.Scalar) -> np.ndarray:
        return np.frombuffer(x.as_buffer(), np.int64).reshape(-1, width)

    def result(best: Best) -> pa.RecordBatch:
        q, c, score = best.found
        return pa.RecordBatch.from_arrays([pa.array(best.ids[q]), pa.array(c), pa.array(score)], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None
        for batch in batches:
            for i in range(len(batch)):
                if batch.column("block")[i].as_py() != block:
                    if best:
                        yield result(best)
                    block = batch.column("block")[i].as_py()
                    best = Best(np.frombuffer(batch.column("query_ids")[i].as_buffer(), np.int64), matrix(batch.column("queries")[i]), k)
                best.meet(np.frombuffer(batch.column("ids")[i].as_buffer(), np.int64), matrix(batch.column("vectors")[i]))
        if best:
            yield result(best)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, v)`` with the highest inner product, for each row of ``queries(vec_id, v)``.

    ``v`` is an array of longs.  Returns ``query_id, rank, vec_id, score``; ties go to the smaller
    ``vec_id``, and a query never finds its own id.  Query blocks and candidate blocks meet in a grid; every cell
    keeps only the best of its queries.
    """
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    blocks = "ids binary, vectors binary"
    own = stored(spread(queries).mapInArrow(packed(width, QUERY_BLOCK), blocks), "queries")
    own = stored(own.select(F.monotonically_increasing_id().alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "queries")
    numbers = [r["block"] for r in own.select("block").collect()]
    rest = vectors.mapInArrow(packed(width, BLOCK), blocks).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(LANES)))
    meeting = rest.withColumn("block", F.explode(F.lit(numbers) if numbers else F.array().cast("array<long>")))
    grid = own.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))).join(meeting, ["block", "lane"])
    found = grid.select("block", "query_ids", "queries", "ids", "vectors").sortWithinPartitions("block").mapInArrow(
        search(k, width), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The nearest vectors of every ``every``-th embedding, on components scaled to 64ths and rounded down.

    Vectors that are null, have no id or hold null or non-finite components take no part; of rows with the
    same id the smallest vector counts.
    """
    x = F.col("embedding")
    finite = F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    vectors = table(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 64)).alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)
