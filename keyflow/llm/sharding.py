"""Byte-balanced shards by Karmarkar-Karp differencing; rows of one group stay together."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import running_start, table

BUNDLES = 4096


def differencing(sizes: list[int], shards: int) -> list[int]:
    """Assign sizes to shards: repeatedly join the two partial partitions with the largest spread.

    A partial partition has one sum per shard.  Two of them are joined in opposite
    order, the largest sum of one with the smallest of the other, which
    cancels their differences.  Ties are settled by position.
    """
    if not sizes:
        return []
    members = [[[i]] + [[] for _ in range(shards - 1)] for i in range(len(sizes))]
    sums = {i: np.array([s] + [0] * (shards - 1), dtype=np.int64) for i, s in enumerate(sizes)}
    heap = [(-s, i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        joined = sums[a] + sums.pop(b)[::-1]
        slots = [x + y if len(x) >= len(y) else y + x for x, y in zip(members[a], reversed(members[b]), strict=True)]
        members[b] = []
        order = np.argsort(-joined, kind="stable")
        sums[a], members[a] = joined[order], [slots[k] for k in order]
        heapq.heappush(heap, (int(sums[a][-1] - sums[a][0]), a))
    shard = [0] * len(sizes)
    for k, group in enumerate(members[heap[0][1]]):
        for i in group:
            shard[i] = k
    return shard


def balanced_shards(rows: DataFrame, group: str, size: str, shards: int, order: str) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``group`` is a 64-bit hash of what must stay together.  Groups as large as an
    even share of ``BUNDLES`` bundles are placed one by one (there are at
    most ``BUNDLES`` of those); all others are first dealt into the bundles by
    their hash.  So differencing sees at most twice ``BUNDLES`` sizes however
    many rows there are, and the bundles are fine enough to level out what large
    groups leave uneven.  Rows are numbered lane by lane, so no task
    holds a whole shard.  A null size counts as 0; an empty table gives an
    empty result.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("_bundle", F.pmod(F.col(group), F.lit(BUNDLES)))
    weight = F.coalesce(F.col(size), F.lit(0)).cast("long")
    total = rows.agg(F.sum(weight)).first()[0] or 0
    groups = rows.groupBy(group, "_bundle").agg(F.sum(weight).alias("_size"))
    large = F.col("_size") * BUNDLES >= max(total, 1)
    parts = (groups.groupBy("_bundle", F.when(large, F.col(group)).alias("_large"))
             .agg(F.sum("_size").alias("_size")).orderBy(F.desc("_size"), "_bundle", "_large").collect())
    placed = differencing([r["_size"] for r in parts], shards)
    places = spark.createDataFrame([(r["_bundle"], r["_large"], s) for r, s in zip(parts, placed, strict=True)],
                                   "_bundle long, _large long, shard int")
    singles = places.where("_large is not null").select(F.col("_large").alias(group), F.col("shard").alias("_own"))
    shared = places.where("_large is null").select("_bundle", F.col("shard").alias("_shared"))
    rows = (rows.join(F.broadcast(singles), group, "left").join(F.broadcast(shared), "_bundle", "left")
            .withColumn("shard", F.coalesce("_own", "_shared")).drop("_own", "_shared", "_bundle"))
    return running_start(rows, "shard", F.lit(1), "slot", order)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document with its byte-balanced shard; documents with equal texts share one.

    A document weighs its UTF-8 bytes plus 16 for its record header; a null text has
    none and counts as empty.  ``grown_shard`` is null: this placement depends on all sizes,
    so it promises nothing about one more shard.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_text"))
    return balanced_shards(docs, "_text", "size", shards, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
