"""License notices in documents, found despite typing errors.

A notice of which at most k characters differ, cut into k + 1 parts, still has one part
unchanged.  So exact searches for the parts find every candidate place, and only there the
``regex`` library's bounded-error matching looks for the whole notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import spread, table
from keyflow.llm.text import slices

#: Phrases that count wherever their words stand next to each other.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Longer notices with the license they name; all are lower case, words separated by one space.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
}
CHARS_PER_ERROR = 10
#: Names and numbers so short that one edit makes another word of them; a place must hold those of its notice unchanged.
NAMES = {b"mit", b"gnu", b"cc", b"by", b"nc", b"0", b"2", b"3", b"4"}

_table = bytearray(range(256))
for _c in range(128):
    _table[_c] = ord(chr(_c).lower()) if chr(_c).isalnum() else 32
WORD_BYTES = bytes(_table)

SPANS = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                            ("edits", pa.int64()), ("found", pa.string()), ("score", pa.float64())]))
FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", SPANS)])
FOUND_SQL = ("doc_id long, n_words long, spans array<struct<label: string, phrase: boolean, first_word: long, "
             "n_words: long, edits: long, found: string, score: double>>")


@cache
def searches() -> list[tuple[bytes, str, bool, int, list[tuple[int, bytes]], regex.Pattern]]:
    """For each phrase and notice: text, label, whether a phrase, errors, parts with their places, pattern."""
    result = []
    for notice, label in [*PHRASES.items(), *NOTICES.items()]:
        text = notice.encode()
        errors = len(text) // CHARS_PER_ERROR
        cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
        parts = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        pattern = regex.compile(rb"(?b)(?<![^ ])(?:" + regex.escape(text, literal_spaces=True) + rb"){e<=%d}(?![^ ])" % errors)
        result.append((text, label, notice in PHRASES, errors, parts, pattern))
    return result


def places(text: bytes, notice: bytes, errors: int, parts: list[tuple[int, bytes]], pattern: regex.Pattern
           ) -> dict[int, tuple[int, int]]:
    """Start of each place of a notice, with its end and number of edits."""
    found: dict[int, tuple[int, int]] = {}
    tried: set[int] = set()
    names = NAMES.intersection(notice.split(b" "))
    for offset, part in parts:
        at = text.find(part)
        while at >= 0:
            start = at - offset
            if start not in tried:
                tried.add(start)
                if text.startswith(b" " + notice + b" ", max(start - 1, 0)) and start > 0:
                    found[start] = (start + len(notice), 0)
                elif errors:
                    m = pattern.search(text, max(0, start - 2 * errors), start + len(notice) + 2 * errors)
                    if m and names <= set(m.group().split(b" ")):
                        edits = sum(m.fuzzy_counts)
                        if edits < found.get(m.start(), (0, errors + 1))[1]:
                            found[m.start()] = (m.end(), edits)
            at = text.find(part, at + 1)
    kept: dict[int, tuple[int, int]] = {}  # of places that overlap, the one with fewer edits
    covered = bytearray(len(text) if found else 0)
    for start, (end, edits) in sorted(found.items(), key=lambda x: (x[1][1], x[0])):
        if edits == 0 or covered.find(1, start, end) < 0:
            kept[start] = (end, edits)
            covered[start:end] = b"\1" * (end - start)
    return kept


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, spans = [], []
        for value in batch.column("text"):
            words = value.as_buffer().to_pybytes().translate(WORD_BYTES).split(b" ")
            words = [w for w in words if w]
            text = b" " + b" ".join(words) + b" "
            own = []
            for notice, label, phrase, errors, parts, pattern in searches():
                for start, (end, edits) in places(text, notice, errors, parts, pattern).items():
                    own.append((start, end, label, phrase, edits, 1 - edits / len(notice)))
            own.sort()
            at = first = 0
            listed = []
            for start, end, label, phrase, edits, score in own:
                first += text.count(b" ", at, start)
                at = start
                found = text[start:end]
                listed.append({"label": label, "phrase": phrase, "first_word": first - 1, "n_words": found.count(b" ") + 1,
                               "edits": edits, "found": found.decode("utf-8", "replace"), "score": score})
            counts.append(len(words))
            spans.append(listed)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, SPANS)], schema=FOUND)


def license_spans(docs: DataFrame) -> DataFrame:
    """Every document of ``docs(doc_id, text)`` with its number of words and the notices found in it.

    A span has its label, first word (from 0), length in words, edits and found text.  Words are runs
    of ASCII letters, digits and non-ASCII characters, in lower case.  A null text is empty.
    """
    return spread(docs.select("doc_id", "text")).mapInArrow(scan, FOUND_SQL)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: exact places of the base phrases, and all labels found with their best score."""
    exact = F.filter("spans", lambda s: s["phrase"] & (s["edits"] == 0))
    first = F.transform("exact", lambda s: s["first_word"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return license_spans(table(spark, data_dir, "documents")).withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"), F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"), labels("exact").alias("base_labels"), labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
