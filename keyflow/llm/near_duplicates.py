"""Documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.8.

A size-aware join.  Small sets are joined by subsets: two sets are linked exactly if they share a
subset of the overlap that their sizes demand, so each set lists its subsets of these
sizes.  For large sets that would be too many; they are joined by inverted lists of their rarest
shingles, which linked sets must share.  The size from which lists are cheaper is chosen from the
corpus.  Sets that meet are then compared by scanning the inverted lists of their whole sets.

Equal sets are one node throughout, so many copies of a text cost no more than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import linked_groups, lookup_side, spread, stored, table
from keyflow.llm.text import Words, expand, mix, rows, slices, span_hashes

SHINGLE = 5
CELL_BITS = 21
PART = 1 << 12
LARGEST_SMALL = 20
BLOCK = 1024
SPARE = 40
SHORT_LIST = 64
LIST_COST = 4  # of one inverted-list entry, in subset entries: it still needs a comparison

SETS = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("part", pa.int64()), ("counts", pa.binary())])


def overlap(n: int, m: int) -> int:
    """The least intersection of linked sets with n and m elements: Jaccard at least 4/5."""
    return -(-4 * (n + m) // 9)


def subset_sizes(n: int, largest: int) -> list[int]:
    """Overlaps that a set of n elements needs with sets of up to ``largest`` elements."""
    partners = range(-(-4 * n // 5), min(largest, 5 * n // 4) + 1)
    return sorted({overlap(n, m) for m in partners if overlap(n, m) <= min(n, m)})


def prefix(n: np.ndarray) -> np.ndarray:
    """How many of its rarest elements a set lists: linked sets meet on one, and on one more for every ``SPARE`` elements."""
    return n - (4 * n + 4) // 5 + 1 + n // SPARE


class Sets:
    """Distinct shingles of a slice of documents: document i has ``values[offsets[i]:offsets[i+1]]``.

    Within a document they are ordered by ``level`` (rare first), then by hash.
    """

    def __init__(self, texts: pa.Array, level: np.ndarray | None = None):
        words = Words(texts, lower=True)
        at = words.windows(SHINGLE)
        doc = np.searchsorted(words.offsets, at, "right") - 1
        count = np.diff(words.offsets)
        short = np.flatnonzero((count > 0) & (count < SHINGLE))
        values = np.append(span_hashes(words.hashes, at, at + SHINGLE),
                           span_hashes(words.hashes, words.offsets[short], words.offsets[short + 1]))
        doc = np.append(doc, short)
        if level is None:
            order = np.lexsort((values, doc))
        else:
            order = np.lexsort((values, level[(values >> np.uint64(64 - CELL_BITS)).astype(np.int64)], doc))
        values, doc = values[order], doc[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
        self.values, self.doc = values[new], doc[new]
        self.offsets = np.searchsorted(self.doc, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.offsets)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(self.values ^ np.uint64(1)))])
        self.nodes = mix(sums[self.offsets[1:]] - sums[self.offsets[:-1]] + self.sizes.astype(np.uint64))


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set as a node with its size; at the end how often shingle cells and small sizes occur.

    A task reports at most 255 for a cell: the counts only order shingles, and any order gives the same links.
    """
    counts, small = np.zeros(1 << CELL_BITS, np.uint32), np.zeros(PART // 4, np.uint32)
    for batch in slices(batches):
        sets = Sets(batch.column("text"))
        np.add.at(counts, (sets.values >> np.uint64(64 - CELL_BITS)).astype(np.int64), np.uint32(1))
        np.add.at(small, np.minimum(sets.sizes, len(small) - 1), np.uint32(1))
        none = pa.nulls(len(batch))
        yield rows(SETS, doc_id=batch.column("doc_id"), node=sets.nodes, n=sets.sizes, part=none.cast(pa.int64()), counts=none.cast(pa.binary()))
    parts = [p.tobytes() for p in [small, *np.minimum(counts, 255).astype(np.uint8).reshape(-1, PART)]]
    none = pa.nulls(len(parts), pa.int64())
    yield rows(SETS, doc_id=none, node=none, n=none, part=np.arange(-1, len(parts) - 1), counts=parts)


def add_up(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    kind = np.uint32 if key[0] < 0 else np.uint8
    total = sum(np.frombuffer(x, kind).astype(np.uint64) for x in frame["counts"])
    return pd.DataFrame({"part": [key[0]], "counts": [total.tobytes()]})


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """0 for cells as full as chance makes them, then one level for every doubling of the excess."""
    usual = float(np.median(counts))
    excess = counts - usual - 5 * np.sqrt(usual + 1)
    return np.where(excess > 0, np.log2(np.maximum(excess, 1)) + 1, 0).astype(np.uint8)


def boundary(sizes: np.ndarray) -> int:
    """The largest set size joined by subsets: the one with the least total cost over the corpus."""
    best, least, total = 0, 0.0, 0.0
    for n in range(1, LARGEST_SMALL + 1):
        total += float(sizes[n]) * (sum(comb(n, c) for c in subset_sizes(n, n)) - LIST_COST * int(prefix(np.array(n))))
        if total < least:
            best, least = n, total
    return best


def list_entries(level: np.ndarray, largest_small: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Entries ``key, node, n``: subsets of small sets, with n = 0, and rarest shingles of sets with n elements."""
    schema = pa.schema([("key", pa.int64()), ("node", pa.int64()), ("n", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = Sets(batch.column("text"), level)
            new = np.zeros(len(batch), bool)
            new[np.unique(sets.nodes, return_index=True)[1]] = True  # of equal sets in this slice, one
            long = np.where(new & (sets.sizes > 0) & (5 * sets.sizes >= 4 * (largest_small + 1)), prefix(sets.sizes), 0)
            key, node = [sets.values[expand(sets.offsets[:-1], long)]], [np.repeat(sets.nodes, long)]
            n = [np.repeat(sets.sizes, long)]
            for i in np.flatnonzero(new & (sets.sizes > 0) & (sets.sizes <= largest_small)):
                own, size = mix(sets.values[sets.offsets[i]:sets.offsets[i + 1]] ^ np.uint64(2)), int(sets.sizes[i])
                for shared in subset_sizes(size, largest_small):
                    gone = np.array(list(combinations(range(size), size - shared)), np.int64).reshape(comb(size, shared), size - shared)
                    key.append(mix(own.sum(dtype=np.uint64) - own[gone].sum(1, dtype=np.uint64) + np.uint64(shared)))
                    node.append(np.full(len(gone), sets.nodes[i]))
                    n.append(np.zeros(len(gone), np.int64))
            yield rows(schema, key=np.concatenate(key), node=np.concatenate(node), n=np.concatenate(n))

    return run


def shared_lists(entries: DataFrame) -> DataFrame:
    """The lists ``key, node, n`` with more than one set, and their length ``d``.

    Every task lists a set that it sees.  Equal sets are one entry here, so copies do not make a list long.
    """
    length = F.count("*").over(Window.partitionBy("key"))
    met = entries.withColumn("d", length).where("d > 1").select("key", "node", "n").distinct()
    return stored(met.withColumn("d", length).where("d > 1"), "lists")


def may_link(lists: DataFrame) -> DataFrame:
    """Links ``a, b`` whose groups hold every pair of linked sets, from ``shared_lists``.

    Sets on a subset's list are chained.  Two sets on a short list of a shingle count how many of their
    rarest shingles they share; linked sets of sizes n and m share at least
    overlap(n, m) + 1 - max(ceil(4n/5) - n // SPARE, ceil(4m/5) - m // SPARE) of them.  Long lists are not paired up: the
    shingles that a set has on long lists count as shared with every other such set.

    Linked sets that meet on long lists only share 1 + ceil(4n/5) // SPARE of them or more.  So a set with h long lists is
    chained on the shortest h - ceil(4n/5) // SPARE of them, and a few common phrases do not join unrelated sets.
    """
    ordered = Window.partitionBy("key").orderBy("node")
    of_set = Window.partitionBy("node")
    crowded = stored(lists.where((F.col("n") > 0) & (F.col("d") > SHORT_LIST)).withColumn("h", F.count("*").over(of_set))
                     .withColumn("nth", F.row_number().over(of_set.orderBy("d", "key"))), "crowded")
    heavy = crowded.where("nth = 1").select("node", "h")
    alike = crowded.where(F.expr(f"nth <= h - ceil(4 * n / 5) div {SPARE}")).select("key", "node")
    chained = (lists.where("n = 0").select("key", "node").union(alike)
               .select(F.col("node").alias("a"), F.lag("node").over(ordered).alias("b")).where("a <> b").distinct())
    before = F.collect_list(F.struct("node", "n")).over(ordered.rowsBetween(-SHORT_LIST, -1))
    pairs = (lists.where((F.col("n") > 0) & (F.col("d") <= SHORT_LIST)).select("node", "n", before.alias("other"))
             .select(F.col("node").alias("a"), "n", F.explode("other").alias("o"))
             .select("a", "n", F.col("o.node").alias("b"), F.col("o.n").alias("m"))
             .where("a <> b and 5 * n >= 4 * m and 5 * m >= 4 * n")
             .groupBy("a", "b", "n", "m").agg(F.count("*").alias("shared")))
    least = F.expr(f"ceil(4 * (n + m) / 9) + 1 - greatest(ceil(4 * n / 5) - n div {SPARE}, ceil(4 * m / 5) - m div {SPARE})")
    one, two = (heavy.select(F.col("node").alias(k), F.col("h").alias(f"h_{k}")) for k in "ab")
    more = F.least(F.coalesce("h_a", F.lit(0)), F.coalesce("h_b", F.lit(0)))
    paired = (pairs.join(lookup_side(one, F.lit(16)), "a", "left").join(lookup_side(two, F.lit(16)), "b", "left")
              .where(F.col("shared") + more >= least).select("a", "b"))
    return chained.union(paired)


def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = Sets(batch.column("text"))
        parts = [sets.values[a:b].tobytes() for a, b in zip(sets.offsets, sets.offsets[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([pa.array(sets.nodes.view(np.int64)), pa.array(parts, pa.binary())], ["node", "shingles"])


def compare(cell: pd.DataFrame) -> pd.DataFrame:
    """Link the sets of a cell by scanning inverted lists; ``side`` 0 meets side 1, or itself if there is no side 1."""
    cell = cell.drop_duplicates("node", ignore_index=True)  # rows with the same id
    sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"]]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    value = mix(np.concatenate(sets) ^ cell["root"].to_numpy().view(np.uint64)[owner])  # groups in one cell stay apart
    distinct, value, df = np.unique(value, return_inverse=True, return_counts=True)
    owner, value = owner[df[value] > 1], value[df[value] > 1]
    by_value = np.argsort(value, kind="stable")
    lists, first = owner[by_value], np.cumsum(df * (df > 1)) - df * (df > 1)
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    side, copies = cell["side"].to_numpy(), cell["copies"].to_numpy()
    crossed = side.any()
    label, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    a, b = [], []
    for i in range(len(sets)):
        if crossed and side[i]:
            continue
        own = value[bounds[i]:bounds[i + 1]]
        shared = np.bincount(lists[expand(first[own], df[own])], minlength=len(sets))
        linked = (100 * shared >= 80 * (sizes + sizes[i] - shared)) & (shared > 0)
        linked &= side == 1 if crossed else np.arange(len(sets)) > i
        other = np.flatnonzero(linked)
        links[i] += copies[other].sum()
        links[other] += copies[i]
        a.append(np.full(len(other), i))
        b.append(other)
    a, b = np.concatenate([*a, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*b, np.zeros(0, np.int64)]).astype(np.int64)
    while len(a):
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
        if (label == before).all():
            break
    nodes = cell["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "near": nodes[label], "links": links})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links, ``n_links`` the number of other rows directly linked.  Texts are
    compared in lower case (A-Z) by words; fewer than five words count as one shingle; texts
    without words are linked with nothing.
    """
    docs = spread(docs.select("doc_id", "text"))
    found = stored(docs.mapInArrow(describe, "doc_id long, node long, n long, part long, counts binary"), "sets")
    sums = {r["part"]: np.frombuffer(r["counts"], np.uint64) for r in found.where("part is not null").select("part", "counts")
            .groupBy("part").applyInPandas(add_up, "part long, counts binary").collect()}
    small = boundary(sums.pop(-1)) if sums else 0
    level = frequency_levels(np.concatenate([sums[k] for k in sorted(sums)]) if sums else np.zeros(1 << CELL_BITS))
    found = found.where("part is null").select("doc_id", "node", "n")

    entries = docs.mapInArrow(list_entries(level, small), "key long, node long, n int")
    groups = linked_groups(may_link(shared_lists(entries)))

    nodes = found.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n").alias("n"))
    members = stored(nodes.join(groups, "node"), "members")
    cells = lookup_side(stored(comparison_cells(members), "cells"), F.lit(40))
    sets = docs.join(lookup_side(members.select("doc_id"), F.lit(8)), "doc_id").select("text").mapInArrow(list_sets, "node long, shingles binary")
    linked = stored(cells.join(sets, "node").groupBy("cell").applyInPandas(compare, "node long, near long, links long"), "linked")

    final = linked_groups(linked.select(F.col("node").alias("a"), F.col("near").alias("b")))
    smallest = final.join(nodes, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    by_node = stored(nodes.join(final, "node", "left").join(smallest, "root", "left").join(links, "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "nodes")
    return found.join(by_node, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("n_links")).otherwise(0).alias("n_links"))


def comparison_cells(members: DataFrame) -> DataFrame:
    """Deal ``members(node, root, n, copies)`` into cells of at most about two blocks: ``cell, side, node, root, copies``.

    Groups that fit a block share cells with others.  A larger group is cut into blocks by set size, and
    only blocks whose sizes allow links meet, each pair in a cell of its own.
    """
    sizes = members.groupBy("root", "n").agg(F.count("*").alias("same"))
    upto = Window.partitionBy("root").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("root", "n", "same", F.coalesce(F.sum("same").over(upto), F.lit(0)).alias("below"),
                         F.sum("same").over(Window.partitionBy("root")).alias("all"))
    placed = members.join(sizes, ["root", "n"]).withColumn(
        "block", F.floor((F.col("below") + F.pmod(F.xxhash64("node"), F.col("same"))) / BLOCK))
    few = placed.where(F.col("all") <= BLOCK)
    shares = few.count() // BLOCK + 1
    together = few.select(F.pmod(F.xxhash64("root"), F.lit(shares)).alias("cell"), F.lit(0).alias("side"), "node", "root", "copies")
    many = placed.where(F.col("all") > BLOCK)
    blocks = many.groupBy("root", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    x, y = blocks.alias("x"), blocks.alias("y")
    meet = x.join(y, F.expr("x.root = y.root and x.block <= y.block and 5 * x.high >= 4 * y.low")).select(
        F.col("x.root").alias("root"), F.col("x.block").alias("one"), F.col("y.block").alias("two"))
    sides = meet.select("root", F.xxhash64("root", "one", "two").alias("cell"), F.explode(F.when(
        F.col("one") == F.col("two"), F.array(F.struct(F.lit(0).alias("side"), F.col("one").alias("block")))).otherwise(
        F.array(F.struct(F.lit(0).alias("side"), F.col("one").alias("block")), F.struct(F.lit(1).alias("side"), F.col("two").alias("block"))))).alias("s"))
    apart = many.join(sides.select("root", "cell", "s.side", "s.block"), ["root", "block"])
    return together.union(apart.select("cell", "side", "node", "root", "copies"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates(table(spark, data_dir, "documents"))
