"""Quality rules: repetition inside a text, and perplexity under a model of the whole corpus.

The model is a modified Kneser-Ney n-gram model over UTF-8 bytes.  Its n-grams grow in number with the corpus, so
Spark counts and smooths them as tables, and texts get their costs from a bounded table of frequent
n-grams and a join with the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import lookup_side, spread, stored, table
from keyflow.llm.text import BASE, BYTE_VALUES, Words, mix, rows, slices, span_hashes, text_bytes

ORDER = 6
#: Different n-grams that a task counts before it hands them on, and how many it hands on at once.
HELD, BATCH = 1 << 22, 1 << 16
#: N-grams whose costs every task holds.
FREQUENT = 1 << 21
PLACE_BITS = 23
#: Costs are whole numbers, so that their sums do not depend on the order of rows.
UNIT = 1 << 20
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LETTERS = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
#: Bands reach this many times the distance from the median to a quartile: four standard deviations if costs are normal.
BAND = 6.0
#: Texts of a language and length (a power of two) whose own upper limit, if lower, weighs as much as that of the language.
EVEN_CLASS = 100
#: The lower limit is this many times as far from the median as this share of the language's texts, or further.
BEYOND, LOWEST = 1.5, 0.01
#: Bytes at which the length of a text and the spread of its language add equally to the width of a language's band.
SHORT_TEXT = 3000

MEASURES = pa.schema([(n, pa.int64()) for n in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                "row", "n_bytes", "n_letters", "cost")])
RULES = [*MEASURES.names[:6], "log_perplexity"]


def codes(raw: np.ndarray, bounds: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The code of the ``order`` bytes that end at each byte, and each byte's document.

    A text starts after ``order - 1`` zero bytes.
    """
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    before, code = raw.astype(np.uint64), raw.astype(np.uint64)
    starts = bounds[:-1][np.diff(bounds) > 0]
    for k in range(1, order):
        before[1:] = before[:-1]
        before[starts] = 0
        code |= before << np.uint64(8 * k)
    return code, doc


def merged(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams with the sums of their counts."""
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of a task's texts with their counts, handed on whenever ``HELD`` different ones have come together."""
    grams, counts, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def handed_on() -> Iterator[pa.RecordBatch]:
        for k in range(0, len(grams), BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(grams[k:k + BATCH].view(np.int64)), pa.array(counts[k:k + BATCH])], ["gram", "n"])

    for batch in slices(batches):
        waiting.append(codes(*text_bytes(batch.column("text")), ORDER)[0])
        size += len(waiting[-1])
        if size >= HELD:
            new, n = np.unique(np.concatenate(waiting), return_counts=True)
            grams, counts = merged(np.append(grams, new), np.append(counts, n))
            waiting, size = [], 0
            if len(grams) >= HELD:
                yield from handed_on()
                grams, counts = grams[:0], counts[:0]
    if waiting:
        new, n = np.unique(np.concatenate(waiting), return_counts=True)
        grams, counts = merged(np.append(grams, new), np.append(counts, n))
    yield from handed_on()


def discounts(n: Sequence[int]) -> list[float]:
    """What is taken off counts of 1, 2 and more, from how many n-grams have the counts 1 to 4."""
    n = [max(1, x) for x in n]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05 * k) for k in (1, 2, 3)]


def probabilities(docs: DataFrame) -> DataFrame:
    """``gram, n, p, apart`` of every n-gram of the texts: its count and its last byte's probability, with and without one occurrence of it.

    A text is part of the corpus, so ``p`` is high for whatever stands in it alone; ``apart`` is what the rest of the corpus says.
    Each n-gram shares its context, and its ending, with at most 255 others, so no key is hot.
    """
    levels = [stored(spread(docs.select("text")).mapInArrow(count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")]
    for k in range(ORDER - 1, 0, -1):  # lower orders count the different bytes in front
        ending = F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1))
        levels.append(stored(levels[-1].groupBy(ending.alias("gram")).agg(F.count("*").alias("n")), "grams"))
    result, n = None, F.col("n")
    for k, level in enumerate(reversed(levels)):
        off = discounts(level.agg(*(F.count_if(n == i) for i in (1, 2, 3, 4))).first())

        def taken(n: Column, off: list[float] = off) -> Column:
            return F.when(n <= 0, 0.0).when(n == 1, off[0]).when(n == 2, off[1]).otherwise(off[2])

        context = Window.partitionBy(F.shiftright("gram", 8))
        level = level.withColumn("total", F.sum("n").over(context)).withColumn("rest", F.sum(taken(n)).over(context))
        if result is None:
            level = level.withColumn("lower", F.lit(1 / 256)).withColumn("lower_apart", F.lit(1 / 256))
        else:
            level = (level.withColumn("ending", F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1)))
                     .join(result.select(F.col("gram").alias("ending"), F.col("p").alias("lower"), F.col("apart").alias("lower_apart")), "ending"))
        lower = F.when(n == 1, F.col("lower_apart")).otherwise(F.col("lower"))  # an n-gram that is gone no longer counts below
        rest = F.col("rest") - taken(n) + taken(n - 1)
        result = level.select("gram", "n", ((n - taken(n) + F.col("rest") * F.col("lower")) / F.col("total")).alias("p"),
                              F.when(F.col("total") == 1, lower).otherwise((n - 1 - taken(n - 1) + rest * lower) / (F.col("total") - 1)).alias("apart"))
    return result


def gram_costs(docs: DataFrame) -> DataFrame:
    """``gram, n, cost`` of every n-gram of the texts; the cost is minus the log of ``apart`` in units of 1 / ``UNIT``."""
    return stored(probabilities(docs).select("gram", "n", F.round(-F.log("apart") * UNIT).cast("int").alias("cost")), "costs")


def least_frequent(costs: DataFrame) -> int:
    """The smallest power of two such that at most ``FREQUENT`` n-grams have that count or a higher one."""
    sizes = dict(costs.groupBy(F.floor(F.log2("n")).cast("int")).count().collect())
    least, total = max(sizes, default=0) + 1, 0
    while least and total + sizes.get(least - 1, 0) <= FREQUENT:
        least -= 1
        total += sizes.get(least, 0)
    return 1 << least


class Costs:
    """The costs of frequent n-grams: a table by hash, and a search for those whose place another one took."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.costs = np.append(grams[order], np.uint64(2**64 - 1)), np.append(costs[order], 0)
        self.places: np.ndarray | None = None

    def place(self, code: np.ndarray) -> np.ndarray:
        return (code * BASE) >> np.uint64(64 - PLACE_BITS)

    def find(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each n-gram's cost, 0 for those that are not here, and whether it is here."""
        if self.places is None:  # built where it is used, not sent
            self.places = np.zeros(1 << PLACE_BITS, np.int32)
            self.places[self.place(self.grams)] = np.arange(len(self.grams))
        at = self.places[self.place(code)]
        here = self.grams[at] == code
        lost = np.flatnonzero(~here)
        at[lost] = np.searchsorted(self.grams, code[lost])
        here[lost] = self.grams[at[lost]] == code[lost]
        return np.where(here, self.costs[at], 0), here


def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive bounds."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated_lines(words: Words) -> np.ndarray:
    """Per document, lines with a word that equal an earlier line of it."""
    breaks = np.flatnonzero(words.raw == 10)
    starts = np.sort(np.concatenate([words.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, words.bounds[1:]]))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    doc = np.searchsorted(words.bounds, starts, "right") - 1
    key = mix(span_hashes(BYTE_VALUES[words.raw], starts, ends) + doc.astype(np.uint64))
    first = np.unique(key, return_index=True)[1]
    n = len(words.bounds) - 1
    return np.bincount(doc, minlength=n) - np.bincount(doc[first], minlength=n)


def repeated_words(words: Words) -> np.ndarray:
    """Per document, words inside a window of ``WINDOW`` words that stands in it more than once."""
    at = words.windows(WINDOW)
    doc = np.searchsorted(words.offsets, at, "right") - 1
    key = mix(span_hashes(words.hashes, at, at + WINDOW) + doc.astype(np.uint64))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + WINDOW, -1)
    return per_document(np.cumsum(edges[:-1]) > 0, words.offsets)


def measure(frequent: Costs) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's measures, the cost of its frequent n-grams, and its ``rare`` n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            words = Words(batch.column("text"))
            code, doc = codes(words.raw, words.bounds, ORDER)
            cost, here = frequent.find(code)
            rare = np.concatenate([[0], np.cumsum(~here)])[words.bounds]
            part = rows(MEASURES, doc_id=batch.column("doc_id"), n_words=np.diff(words.offsets),
                        word_chars=per_document(words.inside & ((words.raw & 0xC0) != 0x80), words.bounds),
                        n_symbols=per_document(SYMBOLS[words.raw], words.bounds), n_dup_lines=repeated_lines(words),
                        n_repeat_words=repeated_words(words), row=np.arange(row, row + len(batch)), n_bytes=np.diff(words.bounds),
                        n_letters=per_document(LETTERS[words.raw], words.bounds), cost=per_document(cost, words.bounds))
            row += len(batch)
            extra = [batch.column("lang"), batch.column("text_hash"),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(code[~here].view(np.int64)))]
            yield pa.RecordBatch.from_arrays([*part.columns, *extra], names=[*MEASURES.names, "lang", "text_hash", "rare"])

    return run


def measured(docs: DataFrame) -> DataFrame:
    """The measures of every document, with ``log_perplexity`` (a byte's mean) and ``letter_cost`` (the same sum, a letter's share).

    Every task holds the costs of frequent n-grams, whose number is bounded; those of all others are joined.
    """
    costs = gram_costs(docs)
    least = least_frequent(costs)
    frequent = costs.where(F.col("n") >= least).select("gram", "cost").toArrow()
    frequent = Costs(frequent["gram"].to_numpy().view(np.uint64), frequent["cost"].to_numpy())
    source = docs.select("doc_id", "text", "lang", F.xxhash64("text").alias("text_hash"))
    found = stored(spread(source).mapInArrow(measure(frequent), ", ".join(f"{n} long" for n in MEASURES.names)
                                             + ", lang string, text_hash long, rare array<long>"), "measures")
    others = (found.select("row", F.explode("rare").alias("gram")).join(costs.where(F.col("n") < least), "gram")
              .groupBy("row").agg(F.sum("cost").alias("others")))
    total = (F.col("cost") + F.coalesce("others", F.lit(0))) / UNIT
    return stored(found.drop("rare").join(others, "row", "left")
                  .withColumn("log_perplexity", total / F.greatest("n_bytes", F.lit(1)))
                  .withColumn("letter_cost", total / F.greatest("n_letters", F.lit(1))).drop("row", "cost", "others"), "rules")


def quality_rules(docs: DataFrame) -> DataFrame:
    """Every document of ``docs(doc_id, text, lang)`` with its measures and the verdicts ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 10 words or with more than a fifth of its words in
    repeated 5-word windows.  Others are rejected if their perplexity, as a letter's share, lies outside the band of their
    language.  Symbols and bars between words are easy to foresee, so they lower a byte's
    mean, but they add to what each letter costs.  The upper limit also depends on the length.  Below the lower limit lie
    texts that follow a pattern, such as numbered lines.  Copies are easy to foresee too, the more the larger their group, but a group
    of ``LOWEST`` of a language's texts moves the limit below itself.  A null language is a language of its own; a null text is
    empty and fails.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found = measured(docs).withColumn("base_failed", failed).withColumn("length", F.floor(F.log2(F.greatest("n_bytes", F.lit(1)))).cast("int"))

    def bands(keys: list[str], name: str) -> DataFrame:
        lowest, lower, middle, upper = (F.col("q")[k] for k in range(4))
        q = F.percentile_approx("letter_cost", [LOWEST, 0.25, 0.5, 0.75], 10000)
        found_bands = (found.where("not base_failed").groupBy(*(F.col(k).alias(f"_{name}_{k}") for k in keys)).agg(q.alias("q"), F.count("*").alias("n"))
                       .withColumn(name, F.struct("n", lowest.alias("lowest"), middle.alias("middle"),
                                                  (BAND * F.greatest(middle - lower, F.lit(0.01))).alias("below"),
                                                  (BAND * F.greatest(upper - middle, F.lit(0.01))).alias("above"))).drop("q", "n"))
        return lookup_side(stored(found_bands, "bands"), F.coalesce(F.octet_length(f"_{name}_lang"), F.lit(0)) + 64)

    for keys, name in ((["lang"], "all"), (["lang", "length"], "alike")):
        same = [F.col(k).eqNullSafe(F.col(f"_{name}_{k}")) for k in keys]
        found = found.join(bands(keys, name), reduce(and_, same), "left")
    width = F.sqrt(1 + SHORT_TEXT / F.greatest("n_bytes", F.lit(1)))
    highest = F.col("all.middle") + F.col("all.above") * width
    own = F.least(F.col("alike.middle") + F.col("alike.above"), highest)
    highest += (own - highest) * F.col("alike.n") / (F.col("alike.n") + EVEN_CLASS)
    lowest = F.col("all.middle") - F.greatest(F.col("all.below") * width, BEYOND * (F.col("all.middle") - F.col("all.lowest")))
    return (found.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("letter_cost").between(lowest, highest), F.lit(True)))
            .select(*RULES, "text_hash", "base_failed", "kept"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality_rules(table(spark, data_dir, "documents")).drop("text_hash")
