"""Language of documents by kernel ridge regression on a blended-spectrum string kernel.

Two texts are as similar as the share of character n-grams (1 to 3) that both contain,
counted once each.  A bounded sample of labelled texts serves as Nystrom landmarks; one ridge
regression per language, one against the rest, is fitted on the kernel values of a larger sample.
Scoring a batch is two matrix products: presence times landmarks, kernel times weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import spread, table
from keyflow.llm.text import LOWER, mix, slices, text_bytes

CELLS = 1 << 14
ORDERS = (1, 2, 3)
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 1e-2
UNKNOWN = "und"


def presence(texts: pa.Array) -> np.ndarray:
    """Which n-gram cells each text fills, whole texts included; cells are hashes of 1 to 3 characters.

    ASCII letters count in lower case, and all that is no letter or non-ASCII character counts as a space.
    """
    raw, bounds = text_bytes(texts)
    raw = LOWER[raw]
    letter = (raw >= 128) | ((raw >= 97) & (raw <= 122))
    raw = np.where(letter, raw, 32).astype(np.uint8)
    starts = np.flatnonzero((raw & 0xC0) != 0x80)  # first byte of every character
    wide = np.zeros(len(raw) + 4, np.uint64)
    wide[:len(raw)] = raw
    code = wide[starts]
    for k in (1, 2, 3):
        tail = wide[starts + k]
        more = ((tail & np.uint64(0xC0)) == 0x80) & (np.uint64(0xC0) <= wide[starts]) & (wide[starts] >= np.uint64((0xC0, 0xE0, 0xF0)[k - 1]))
        code = np.where(more, code | (tail << np.uint64(8 * k)), code)
    doc = np.searchsorted(bounds, starts, "right") - 1
    filled = np.zeros((len(texts), CELLS), bool)
    gram = np.zeros(len(code), np.uint64)
    for n in ORDERS:
        size = len(code) - n + 1
        if size <= 0:
            break
        gram = mix(gram[:size] * np.uint64(0x9E3779B97F4A7C15) + code[n - 1:])
        same = doc[:size] == doc[n - 1:]
        filled[doc[:size][same], (gram[same] >> np.uint64(50)).astype(np.int64)] = True
    return filled


def kernel(x: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams, divided by the geometric mean of both texts' numbers of n-grams."""
    norm = np.sqrt(np.maximum(x.sum(1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(1), 1))
    return (x.astype(np.float32) @ landmarks.T.astype(np.float32)) / norm


class Model:
    """Landmarks, and one weight column per language over their kernel values."""

    def __init__(self, filled: np.ndarray, langs: list[str]):
        self.langs = sorted(set(langs))
        wanted = np.array([self.langs.index(x) for x in langs])
        picked = np.concatenate([np.flatnonzero(wanted == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(self.langs))])
        self.landmarks = filled[picked]
        values, vectors = np.linalg.eigh(kernel(self.landmarks, self.landmarks).astype(float))
        kept = values > 1e-6 * values[-1]
        half = vectors[:, kept] / np.sqrt(values[kept])  # the Nystrom map from kernel values to features
        x = np.c_[kernel(filled, self.landmarks) @ half, np.ones(len(filled))]
        share = np.bincount(wanted)[wanted]  # every language weighs the same
        y = np.where(wanted[:, None] == np.arange(len(self.langs)), 1.0, 0.0)
        weighted = x.T / share
        solved = np.linalg.solve(weighted @ x + RIDGE / len(filled) * np.eye(x.shape[1]), weighted @ y)
        self.weights, self.offset = half @ solved[:-1], solved[-1]

    def scores(self, filled: np.ndarray) -> np.ndarray:
        return kernel(filled, self.landmarks) @ self.weights + self.offset


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        bits = np.packbits(presence(batch.column("text")), axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("rank"), pa.array([x.tobytes() for x in bits], pa.binary())],
                                         ["lang", "rank", "bits"])


def fit(labelled: DataFrame) -> Model | None:
    """Fit on about ``SAMPLE_PER_LANGUAGE`` texts per language of ``labelled(doc_id, text, lang)``.

    The sample depends on a hash of ``doc_id`` only.  The driver gets fixed-size bit vectors, never texts.
    Without any labelled text there is no model.
    """
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_PER_LANGUAGE / n))]), F.col("lang"))
    rank = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.select("text", "lang", rank.alias("rank")).where(F.col("rank") < share)
    rows = spread(sample).mapInArrow(_features, "lang string, rank double, bits binary").collect()
    rows.sort(key=lambda r: (r["rank"], r["lang"]))
    filled = np.unpackbits(np.frombuffer(b"".join(bytes(r["bits"]) for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return Model(filled.astype(bool), [r["lang"] for r in rows]) if rows else None


def predictor(model: Model | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs, best = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            known = np.flatnonzero(batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool))
            if model and len(known):
                scores = model.scores(presence(batch.column("text"))[known])
                top = scores.argmax(1)
                langs[known] = np.array(model.langs, object)[top]
                best[known] = np.clip(scores[np.arange(len(top)), top], 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(best)],
                                             ["doc_id", "lang_pred", "score"])

    return run


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``; ``und`` for texts without a letter."""
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return spread(docs.select("doc_id", "text", letter.alias("has_letter"))).mapInArrow(
        predictor(model), "doc_id long, lang_pred string, score double")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "text", "lang"))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
