"""Generate keyed tables of any size from field rules, reproducibly from a seed.

Every value is a function of (seed, row number, field, position), computed
with Spark's ``xxhash64`` over ``spark.range``: the same parameters give the
same rows on any cluster size, and rows are produced in parallel by every
task.  Rules:

- ``Iteration(start, step)``: ``start + step * row`` (numbers or timestamps),
- ``Range(low, high, type)``: uniform in ``[low, high]``,
- ``Options(values)``: one of a list,
- ``Regex(pattern)``: text matching a pattern of literals, classes such as
  ``[0-9A-Z]`` and ``{n}`` repeats.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCALE = float(2**53)


def unit_uniform(seed: int, field: str, salt: int = 0) -> Column:
    """A value in [0, 1) from the row number, the field name and the seed."""
    h = F.xxhash64(F.lit(seed), F.col("row"), F.lit(field), F.lit(salt))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_SCALE)


@dataclass(frozen=True)
class Iteration:
    start: object
    step: object

    def column(self, seed: int, field: str) -> Column:
        if isinstance(self.start, dt.datetime):
            step_us = int(self.step.total_seconds() * 1_000_000)
            start_us = int(self.start.timestamp() * 1_000_000)
            return F.timestamp_micros(F.lit(start_us) + F.col("row") * F.lit(step_us))
        return F.lit(self.start) + F.col("row") * F.lit(self.step)


@dataclass(frozen=True)
class Range:
    low: float
    high: float
    type: str = "double"

    def column(self, seed: int, field: str) -> Column:
        u = unit_uniform(seed, field)
        if self.type in ("int", "long", "bigint"):
            span = int(self.high) - int(self.low) + 1
            return (F.lit(int(self.low)) + F.floor(u * F.lit(span))).cast(self.type)
        value = F.lit(float(self.low)) + u * F.lit(float(self.high) - float(self.low))
        if self.type == "float":
            # rounding to float may step just past an end of the range
            return F.least(F.greatest(value.cast("float"), F.lit(self.low).cast("float")),
                           F.lit(self.high).cast("float"))
        return value.cast(self.type)


@dataclass(frozen=True)
class Options:
    values: Sequence

    def column(self, seed: int, field: str) -> Column:
        idx = F.floor(unit_uniform(seed, field) * F.lit(len(self.values))).cast("int")
        return F.element_at(F.array(*[F.lit(v) for v in self.values]), idx + 1)


_TOKEN = re.compile(r"\[([^\]]+)\]|\\(.)|(.)")


def _expand_class(body: str) -> str:
    chars, i = [], 0
    while i < len(body):
        if i + 2 < len(body) and body[i + 1] == "-":
            chars.extend(chr(c) for c in range(ord(body[i]), ord(body[i + 2]) + 1))
            i += 3
        else:
            chars.append(body[i])
            i += 1
    return "".join(chars)


def parse_pattern(pattern: str) -> list[str]:
    """A pattern as a list of per-position alphabets (a literal is a one-letter alphabet)."""
    out: list[str] = []
    pos = 0
    while pos < len(pattern):
        m = _TOKEN.match(pattern, pos)
        cls, esc, lit = m.groups()
        alphabet = _expand_class(cls) if cls is not None else (esc if esc is not None else lit)
        pos = m.end()
        rep = re.match(r"\{(\d+)\}", pattern[pos:])
        count = 1
        if rep:
            count = int(rep.group(1))
            pos += rep.end()
        out.extend([alphabet] * count)
    return out


@dataclass(frozen=True)
class Regex:
    pattern: str

    def column(self, seed: int, field: str) -> Column:
        parts = []
        for i, alphabet in enumerate(parse_pattern(self.pattern)):
            if len(alphabet) == 1:
                parts.append(F.lit(alphabet))
            else:
                idx = F.floor(unit_uniform(seed, field, i + 1) * F.lit(len(alphabet))).cast("int")
                parts.append(F.substring(F.lit(alphabet), idx + 1, 1))
        return F.concat(*parts)


def generate_table(spark: SparkSession, rows: int, rules: Mapping[str, object], seed: int = 0,
                   partitions: int | None = None) -> DataFrame:
    """``rows`` rows numbered from 0 (column ``row``), one column per rule, in rule order."""
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    base = base.withColumnRenamed("id", "row")
    return base.select("row", *[rule.column(seed, name).alias(name) for name, rule in rules.items()])


def generate_stream(spark: SparkSession, rules: Mapping[str, object], seed: int = 0,
                    rows_per_batch: int = 1000, partitions: int | None = None) -> DataFrame:
    """The same rule-generated rows as a stream: row numbers from the ``rate-micro-batch`` source.

    Each micro-batch carries the next ``rows_per_batch`` row numbers, so a
    stream that is stopped and restarted from its checkpoint continues the
    sequence, and its rows equal :func:`generate_table`'s.
    """
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    base = reader.load().select(F.col("value").alias("row"))
    return base.select("row", *[rule.column(seed, name).alias(name) for name, rule in rules.items()])
