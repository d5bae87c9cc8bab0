"""Console input: ``key,value`` lines typed into a console producer.

A line becomes a record by splitting at its first comma only; the value keeps
any later commas.  Values are meant to be JSON temperature readings.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json import json_integer, with_json_fields
from keyflow.session import scratch_path
from keyflow.sources.archive import read_table
from keyflow.sources.sinks import write_table


def split_first(line: str = "line", sep: str = ",") -> tuple:
    """(key, value) columns of a line split at the first ``sep``; null when there is none."""
    pos = F.instr(F.col(line), sep)
    has = pos > 0
    key = F.when(has, F.substring_index(F.col(line), sep, 1))
    value = F.when(has, F.expr(f"substr({line}, instr({line}, '{sep}') + {len(sep)})"))
    return key, value


def keyed_lines(lines: DataFrame, line: str = "line", rejected: dict | None = None) -> DataFrame:
    """Records from lines with a separator; lines without one are counted as rejected.

    When ``rejected`` is a dict, it receives an observation whose
    ``rejected_lines`` metric is set once the records are computed.
    """
    key, value = split_first(line)
    marked = lines.select(key.alias("key"), value.alias("value"))
    if rejected is not None:
        obs = Observation("console_lines")
        marked = marked.observe(obs, F.count(F.when(F.col("key").isNull(), 1)).alias("rejected_lines"),
                                F.count(F.lit(1)).alias("lines"))
        rejected["observation"] = obs
    return marked.where(F.col("key").isNotNull())


def parse_keyed_lines(spark: SparkSession, data_dir: str, rejected: dict | None = None,
                      output: str | None = None) -> DataFrame:
    """Console lines as keyed records, split at the first comma, nothing trimmed.

    The records are stored; lines without a separator are counted in the same
    pass, logged, and put in ``rejected["rejected_lines"]`` when a dict is given.
    """
    counts: dict = {}
    records = keyed_lines(read_table(spark, data_dir, "console_lines"), rejected=counts)
    stored = write_table(records, output or scratch_path(spark, "console_records"))
    n = int(counts["observation"].get["rejected_lines"] or 0)
    logging.getLogger(__name__).info("console lines without a separator: %d", n)
    if rejected is not None:
        rejected["rejected_lines"] = n
    return stored


def temperature_readings(records: DataFrame) -> DataFrame:
    """Typed readings from JSON values; ``corrupt`` when a value is not one JSON object."""
    parsed = with_json_fields(records, "value", ["id", "temperature"])
    return parsed.select("key", json_integer("_j_id").alias("id"),
                         json_integer("_j_temperature").alias("temperature"),
                         (~F.col("_j_is_object")).alias("corrupt"))


def console_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Console records decoded into (key, id, temperature, corrupt)."""
    return temperature_readings(parse_keyed_lines(spark, data_dir))


# The same result in DuckDB SQL (tables as views under their names): split each line at its first comma.
PARSE_KEYED_LINES_SQL = """
SELECT substr(line, 1, strpos(line, ',') - 1) AS key, substr(line, strpos(line, ',') + 1) AS value
FROM console_lines
WHERE strpos(line, ',') > 0
"""
