"""Probability of whole texts under a language model of the corpus itself.

The model predicts each byte from those before it by modified Kneser-Ney smoothing.  Spark counts and smooths its n-grams as
tables.  The most frequent ones go to all workers as a compact trie; texts' other n-grams are joined with
their costs, so the model may grow with the corpus.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.quality import BATCH, HELD, Costs, codes, discounts, merged, per_document
from keyflow.llm.tables import spread, stored, table
from keyflow.llm.text import Words, rows, slices
from keyflow.llm.trie import Trie

ORDER = 6
#: N-grams in the trie, and words in the table, that every worker holds.
FREQUENT = {"gram": 1 << 22, "word": 1 << 20}
#: Bytes of text whose n-grams are looked up together, each distinct one once.
TOGETHER = 1 << 20
#: Parts of a decimal digit in which the costs of bytes are stored; the dearest stored byte costs 16 digits.
DIGIT = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM, WORD = 0, 1
SCORES = pa.schema([("row", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counts", pa.float64()), ("cost", pa.int64())])


def normal_text(text: str = "text") -> Column:
    """A text in lower case (A to Z) with single spaces between its words and a line break as its end."""
    words = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[\x20\x09-\x0D]+", " ")
    return F.concat(F.trim(words), F.lit("\n"))


def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams and words of a task's texts, with their numbers in texts to learn from; what stands only in others gets 0."""
    keys, counts, waiting, size = [np.zeros(0, np.uint64)] * 2, [np.zeros(0, np.int64)] * 2, [], 0

    def take_up() -> None:
        for kind in (GRAM, WORD):
            new, n = (np.concatenate(x) for x in zip(*(w[kind] for w in waiting), strict=True))
            keys[kind], counts[kind] = merged(np.append(keys[kind], new), np.append(counts[kind], n))
        waiting.clear()

    def handed_on() -> Iterator[pa.RecordBatch]:
        for kind in (GRAM, WORD):
            for k in range(0, len(keys[kind]), BATCH):
                part = keys[kind][k:k + BATCH]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), kind, np.int32)), pa.array(part.view(np.int64)),
                                                  pa.array(counts[kind][k:k + BATCH])], ["kind", "key", "n"])
            keys[kind], counts[kind] = keys[kind][:0], counts[kind][:0]

    for batch in slices(batches):
        learned = batch.column("learned").to_numpy(zero_copy_only=False).astype(np.int64)
        words = Words(batch.column("text"))
        code, doc = codes(words.raw, words.bounds, ORDER)
        waiting.append((merged(code, learned[doc]), merged(words.hashes, np.repeat(learned, np.diff(words.offsets)))))
        size += len(waiting[-1][GRAM][0])
        if size >= HELD:
            take_up()
            size = 0
            if len(keys[GRAM]) + len(keys[WORD]) >= HELD:
                yield from handed_on()
    if waiting:
        take_up()
    yield from handed_on()


def gram_costs(counts: DataFrame) -> DataFrame:
    """``key, n, value`` of every n-gram of ``counts(key, n)``, those never learned included; ``value`` is its last byte's cost.

    An n-gram shares its context, and its ending, with at most 255 others, so no key is hot.
    """
    n, result = F.col("n"), None
    levels = [counts]
    for k in range(ORDER - 1, 0, -1):  # lower orders count the different bytes in front
        ending = F.col("key").bitwiseAND(F.lit((1 << 8 * k) - 1))
        levels.append(stored(levels[-1].groupBy(ending.alias("key")).agg(F.count_if(n > 0).alias("n")), "levels"))
    for k, level in enumerate(reversed(levels)):
        off = discounts(level.agg(*(F.count_if(n == i) for i in (1, 2, 3, 4))).first())
        taken = F.when(n == 0, 0.0).when(n == 1, off[0]).when(n == 2, off[1]).otherwise(off[2])
        context = Window.partitionBy(F.shiftright("key", 8))
        level = level.withColumn("total", F.sum(n).over(context)).withColumn("rest", F.sum(taken).over(context))
        if result is None:
            level = level.withColumn("lower", F.lit(1 / 256))
        else:
            level = (level.withColumn("ending", F.col("key").bitwiseAND(F.lit((1 << 8 * k) - 1)))
                     .join(result.select(F.col("key").alias("ending"), F.col("p").alias("lower")), "ending"))
        p = F.when(F.col("total") == 0, F.col("lower")).otherwise((n - taken + F.col("rest") * F.col("lower")) / F.col("total"))
        result = level.select("key", "n", p.alias("p"))
    return result.select("key", "n", F.least(F.round(-F.log10("p") * DIGIT), F.lit(65535)).cast("long").alias("value"))


def least_count(numbers: DataFrame, most: int) -> int:
    """The smallest count such that at most ``most`` keys of ``numbers(n)`` have it or a higher one: 0, or a power of two."""
    sizes = dict(numbers.groupBy(F.when(F.col("n") == 0, -1).otherwise(F.floor(F.log2("n"))).cast("int")).count().collect())
    least, total = max(sizes, default=-1) + 1, 0
    while least >= 0 and total + sizes.get(least - 1, 0) <= most:
        least -= 1
        total += sizes.get(least, 0)
    return 1 << least if least >= 0 else 0


def build_trie(rows: pa.Table) -> pa.Table:
    grams, costs = rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy()
    order = np.argsort(grams)
    return Trie.build(grams[order], costs[order], ORDER)


def shared_trie(frequent: DataFrame) -> str:
    """Build the trie in one task, which ``FREQUENT`` bounds, and give every executor a copy; returns the file's name."""
    made = spread(frequent.select("key", "value", F.lit(0).alias("all"))).groupBy("all").applyInArrow(build_trie, "name string, data binary").toArrow()
    path = os.path.join(tempfile.mkdtemp(prefix="keyflow-"), f"trie-{uuid.uuid4().hex[:12]}.arrow")
    with pa.OSFile(path, "wb") as file, pa.ipc.new_file(file, made.schema) as writer:
        writer.write_table(made)
    frequent.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def scorer(trie: str, words: Costs):
    """Each text's sums over its frequent words and n-grams, and lists of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, model = TaskContext.get().partitionId() << 40, Trie.mapped(SparkFiles.get(trie))
        for batch in slices(batches, size=TOGETHER):
            text = Words(batch.column("text"))
            grams, at = np.unique(codes(text.raw, text.bounds, ORDER)[0], return_inverse=True)
            cost, found = model.find(grams)
            count, known = words.find(text.hashes)
            part = rows(SCORES, row=np.arange(row, row + len(batch)), n_tokens=np.diff(text.offsets) + 1, n_known=per_document(count > 0, text.offsets),
                        counts=np.diff(np.append(0, np.cumsum(np.log10(count + 1.0)))[text.offsets]) if len(count) else np.zeros(len(batch)),
                        cost=per_document(cost[at], text.bounds))
            row += len(batch)
            lists = []
            for rare, keys, offsets in ((~found[at], grams[at], text.bounds), (~known, text.hashes, text.offsets)):
                ends = np.append(0, np.cumsum(rare))[offsets]
                lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[rare].view(np.int64))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("learned"), *part.columns, *lists],
                                             names=["doc_id", "learned", *SCORES.names, "grams", "words"])

    return run


def text_scores(docs: DataFrame, learned: Column) -> DataFrame:
    """The probability of every text of ``docs(doc_id, text)``, by a model of those for which ``learned`` is true.

    Tokens are words between spaces, with A to Z in lower case, and one end a text.  Returns ``doc_id, learned, n_tokens, n_known``
    (tokens that were learned), ``train_tokens``, ``base_score`` (log10 of the probability by single words, add-one) and ``score`` (by
    the n-gram model).  A null text is empty and has its end only; a null ``learned`` is false; equal rows each count.
    """
    texts = docs.select("doc_id", F.coalesce(learned, F.lit(False)).alias("learned"), normal_text().alias("text"))
    counts = stored(spread(texts).mapInArrow(tally, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    grams = stored(gram_costs(counts.where(F.col("kind") == GRAM).drop("kind")), "costs")
    words = counts.where(F.col("kind") == WORD).select("key", "n", F.col("n").alias("value"))
    distinct, total = words.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = texts.where("learned").count()
    distinct, total = distinct + (ends > 0), total + ends

    least = {GRAM: least_count(grams, FREQUENT["gram"]), WORD: least_count(words, FREQUENT["word"])}
    trie = shared_trie(grams.where(F.col("n") >= least[GRAM]))
    held = words.where(F.col("n") >= least[WORD]).select("key", "value").toArrow()
    scored = stored(spread(texts).mapInArrow(scorer(trie, Costs(held["key"].to_numpy().view(np.uint64), held["value"].to_numpy())),
                                             "doc_id long, learned boolean, row long, n_tokens long, n_known long, counts double, cost long, "
                                             "grams array<long>, words array<long>"), "scores")
    rare = [scored.select("row", F.explode(name).alias("key")).join(numbers.where(F.col("n") < least[kind]), "key")
            .select("row", F.lit(kind).alias("kind"), "value") for name, kind, numbers in (("grams", GRAM, grams), ("words", WORD, words))]
    is_word = F.col("kind") == WORD
    others = rare[0].union(rare[1]).groupBy("row").agg(
        F.count_if(is_word & (F.col("value") > 0)).alias("more_known"), F.sum(F.when(is_word, F.log10(F.col("value") + 1)).otherwise(0.0)).alias("more_counts"),
        F.sum(F.when(is_word, 0).otherwise(F.col("value"))).alias("more_cost"))
    found = scored.drop("grams", "words").join(others, "row", "left").fillna(0, ["more_known", "more_counts", "more_cost"])
    return found.select(
        "doc_id", "learned", "n_tokens", (F.col("n_known") + F.col("more_known") + F.lit(int(ends > 0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counts") + F.col("more_counts") + F.log10(F.lit(ends + 1.0)) - F.col("n_tokens") * F.log10(F.lit(total + distinct + 1.0))).alias("base_score"),
        (-(F.col("cost") + F.col("more_cost")) / DIGIT).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the documents table; every seventh document or so is held out, by a checksum of its id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return text_scores(table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
