"""How the sources of a language differ in their words.

The counts of a language form a matrix of sources by words.  Most words are missing from most sources, and two
sources that lack a word differ there by an amount that depends on their totals alone.  So each tile of
the matrix becomes a quadtree, and two sources descend it together only where either has a count; all
the rest is priced at once.

All shares are whole numbers in units of 1 / ``UNIT``, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import spread, stored, table
from keyflow.llm.text import LOWER, Words, mix, slices

UNIT = 1_000_000_000
LEAST_DOCS = 3
TOP_TERMS = 200
#: Sources, and words, of a tile; a leaf of its quadtree holds ``STRIP`` words of one source.
GROUPS, TERMS, STRIP = 64, 2048, 16
#: Quadrants that are opened at once.
OPEN = 1 << 15
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of texts, every word of a language and source with its places and its documents."""
    for batch in slices(batches):
        words = Words(batch.column("text"), NO_LETTER, lower=True)
        doc = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
        group = pc.rank(pa.array([f"{a}\0{b}" for a, b in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())], pa.string()),
                        tiebreaker="min").to_numpy().astype(np.uint64)
        _, first, in_doc = np.unique(mix(words.hashes + doc.astype(np.uint64)), return_index=True, return_counts=True)
        key = mix(words.hashes[first] + group[doc[first]])
        order = np.argsort(key)
        starts = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[:len(order)])
        if not len(starts):
            continue
        at = first[order[starts]]
        lengths = words.ends[at] - words.starts[at]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(words.starts[at] - ends + lengths, lengths)
        terms = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(LOWER[words.raw[places]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(doc[at])), batch.column("source").take(pa.array(doc[at])), terms,
             pa.array(np.add.reduceat(in_doc[order], starts)), pa.array(np.diff(np.append(starts, len(order))))],
            ["lang", "source", "term", "n", "docs"])


def share(count: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """The smoothed share of a word, in whole units and at least 1; decimals, as counts times ``UNIT`` outgrow a long."""
    wide = [F.col(c).cast("decimal(20,0)") if isinstance(c, str) else c.cast("decimal(20,0)") for c in (count, total, terms)]
    part = F.call_function("div", (wide[0] + 1) * F.lit(UNIT).cast("decimal(10,0)"), wide[1] + wide[2])
    return part + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


class Tile:
    """Shares of some sources and words, as a quadtree of the strips in which a source has a count."""

    def __init__(self, shares: np.ndarray, counted: np.ndarray):
        order = np.lexsort(counted)  # words of the same sources stand together, which leaves large empty quadrants
        shares, counted = shares[:, order], counted[:, order]
        n = -(-shares.shape[1] // STRIP)
        side = 1 << max(len(shares) - 1, n - 1, 0).bit_length()
        self.widths = np.minimum(STRIP, shares.shape[1] - STRIP * np.arange(n))
        spare = n * STRIP - shares.shape[1]
        # spare words have the same share everywhere, so they add nothing
        self.shares = np.pad(shares, ((0, 0), (0, spare)), constant_values=1).reshape(len(shares), n, STRIP)
        strips = np.pad(counted, ((0, 0), (0, spare))).reshape(len(shares), n, STRIP).any(2)
        self.levels = [np.pad(strips, ((0, side - len(shares)), (0, side - n)))]
        while len(self.levels[-1]) > 1:
            level = self.levels[-1]
            self.levels.append(level[::2, ::2] | level[1::2, ::2] | level[::2, 1::2] | level[1::2, 1::2])

    def compare(self) -> tuple[np.ndarray, np.ndarray]:
        """For every two sources, their difference over the strips where either has a count, and the words of these strips."""
        n = len(self.shares)
        value, seen = np.zeros(n * n, np.int64), np.zeros(n * n, np.int64)
        waiting = [(len(self.levels) - 1, np.zeros((3, 1), np.int64))]
        while waiting:
            k, (a, b, c) = waiting.pop()
            used = self.levels[k][a, c] | self.levels[k][b, c]
            a, b, c = a[used], b[used], c[used]
            if k:
                half = np.indices((2, 2, 2)).reshape(3, 8, 1)
                inner = (2 * np.stack([a, b, c])[:, None] + half).reshape(3, -1)
                inner = inner[:, (inner[:2] << (k - 1) < n).all(0)]
                waiting += [(k - 1, inner[:, i:i + OPEN]) for i in range(0, inner.shape[1], OPEN)]
            elif len(a):
                p, q = self.shares[a, c], self.shares[b, c]
                np.add.at(value, a * n + b, ((p - q) * (p - q) // q).sum(1))
                np.add.at(seen, a * n + b, self.widths[c])
        return value.reshape(n, n), seen.reshape(n, n)


def compare_tile(rows: pa.Table) -> pa.Table:
    """Differences of the sources of one tile, or of one block of sources and another."""
    terms = rows["term"].combine_chunks().dictionary_encode()
    groups, first, at = np.unique(rows["group"].to_numpy(), return_index=True, return_inverse=True)
    block = rows["block"].to_numpy()[first]
    here = terms.is_valid().to_numpy(zero_copy_only=False)
    absent = np.zeros(len(groups), np.int64)
    absent[at[~here]] = rows["share"].to_numpy()[~here]
    column = terms.indices.fill_null(0).to_numpy()
    shares = np.repeat(absent[:, None], len(terms.dictionary), 1)
    counted = np.zeros(shares.shape, bool)
    shares[at[here], column[here]], counted[at[here], column[here]] = rows["share"].to_numpy()[here], True
    value, seen = Tile(shares, counted).compare() if len(terms.dictionary) else np.zeros((2, len(groups), len(groups)), np.int64)
    # where two blocks meet, only pairs across them count: those inside a block have a tile of their own
    wanted = block[:, None] != block if len(np.unique(block)) > 1 else ~np.eye(len(groups), dtype=bool)
    first, second = np.nonzero(wanted)
    return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(first), pa.string()), "group": groups[first], "against": groups[second],
                     "value": value[first, second], "seen": seen[first, second]})


def ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    rows = rows.withColumn("rank", rank)
    return (rows.where(F.col("rank") <= most) if most else rows).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def source_divergence(docs: DataFrame) -> DataFrame:
    """For each source of a language, its distance to every other one, and the words that set it apart.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair``, ``item`` is the other source; in part ``term``, a word
    that the source uses more than its language does, the first ``TOP_TERMS`` only.  Words are runs of
    letters in at least ``LEAST_DOCS`` documents of the language.  Nulls count as empty text, and equal rows each count.  A source without
    words has a row for every other source all the same; a language of one source has none.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(spread(docs).mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= LEAST_DOCS).drop("docs"), "kept")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    counts = stored(counts.drop("docs").join(kept, ["lang", "term"]), "counts")
    none = F.lit(0).cast("long")
    groups = (docs.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
              .withColumn("group", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
              .withColumn("groups", F.count("*").over(Window.partitionBy("lang")))
              .withColumn("absent", F.when(F.col("terms") > 0, share(none)).otherwise(1)))
    groups = stored(groups, "sources")
    shares = stored(counts.join(groups, ["lang", "source"]).withColumn("share", share("n")), "shares")

    q = share("in_lang", "lang_total")
    terms = shares.where(F.col("share") > q).select("lang", "source", F.col("term").alias("item"), difference(F.col("share"), q).alias("value"))

    # every source also has a row without a word in each tile: the share of words that it lacks
    tiles = F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1))
    columns = ["lang", "group", "groups", "share", "term"]
    cells = shares.select(*columns, F.pmod(F.xxhash64("term"), tiles).alias("tile")).union(
        groups.select("lang", "group", "groups", F.col("absent").alias("share"), F.lit(None).cast("string").alias("term"),
                      F.explode(F.sequence(none, tiles - 1)).alias("tile")))
    cells = (cells.withColumn("block", F.floor(F.col("group") / GROUPS))
             .withColumn("met", F.explode(F.sequence(none, F.floor((F.col("groups") - 1) / GROUPS))))
             .select("lang", "group", "share", "term", "tile", "block", F.least("block", "met").alias("one"), F.greatest("block", "met").alias("other")))
    pairs = (spread(cells).groupBy("lang", "tile", "one", "other").applyInArrow(compare_tile, "lang string, group long, against long, value long, seen long")
             .groupBy("lang", "group", "against").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    others = groups.select("lang", F.col("group").alias("against"), F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    pairs = (pairs.join(groups.select("lang", "group", "source", "terms", "absent"), ["lang", "group"]).join(others, ["lang", "against"])
             .withColumn("value", F.col("value") + (F.col("terms") - F.col("seen")) * difference(F.col("absent"), F.col("other_absent"))))
    return ranked(pairs, "pair").union(ranked(terms, "term", TOP_TERMS))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of the documents table."""
    return source_divergence(table(spark, data_dir, "documents"))
