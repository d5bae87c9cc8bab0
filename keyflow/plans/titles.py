"""Media catalogue: the keyed title table and the JSON production-change stream.

Titles arrive keyed by a 4-byte big-endian INT id with framed Avro values
(``TITLE``, nullable).  Production changes arrive as JSON text whose event
time is the ``created_at`` text, ``yyyy-MM-dd HH:mm:ss`` in UTC.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json import json_integer, json_string, utc_timestamp, with_json_fields
from keyflow.operators.aggregates import tumbling
from keyflow.operators.decode import REASON, decode_frames, flatten
from keyflow.operators.joins import join_table
from keyflow.operators.tables import current_table
from keyflow.plans.common import SUBJECTS, archive, declare_stream, registry
from keyflow.session import scratch_path
from keyflow.sources.archive import distinct_records, key_text
from keyflow.sources.sinks import write_table

CREATED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"
CREATED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
CHANGE_COLUMNS = ["partition", "offset", "rowkey", "uuid", "title_id", "change_type", "created_at", "event_time"]


def int_key(col: str = "key"):
    """A 4-byte big-endian signed INT key; null when the key is null or not 4 bytes."""
    unsigned = F.conv(F.hex(F.col(col)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(F.col(col)) == 4, signed).cast("int")


def titles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current title per id: tombstones delete, null or malformed keys are ignored, revivals kept."""
    reg = registry(spark, data_dir)
    decoder = reg.decoder(subject=SUBJECTS["title_log"], fields=["TITLE"])
    records = archive(spark, data_dir, "title_log").select(
        int_key().alias("id"), "partition", "offset", "timestamp", "value").where(F.col("id").isNotNull())
    rows = flatten(decode_frames(records, decoder, keep=["id", "partition", "offset", "timestamp"],
                                 with_reason=True))
    usable = rows.where(F.col(REASON).isNull() | (F.col(REASON) == "null_value"))
    table = current_table(usable, ["id"], F.col(REASON).isNull(), values=["TITLE"])
    return table.select("id", F.col("TITLE").alias("title"))


def parse_changes(records: DataFrame) -> DataFrame:
    """JSON production changes with a reason per record (null when usable).

    Reasons: ``null_value``, ``not_json_object``, ``bad_created_at``.  Fields
    keep a value only when it has the JSON type expected (integers for ids,
    a string for ``change_type``).  Each payload is parsed once.
    """
    parsed = with_json_fields(records, F.col("value").cast("string"),
                              ["uuid", "title_id", "change_type", "created_at"])
    created = json_string("_j_created_at")
    event_time = utc_timestamp(created, CREATED_AT_FORMAT)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("_j_is_object"), F.lit("not_json_object"))
              .when(created.isNull() | ~created.rlike(CREATED_AT_PATTERN) | event_time.isNull(),
                    F.lit("bad_created_at")))
    return parsed.select(
        "partition", "offset", key_text().alias("rowkey"),
        json_integer("_j_uuid").alias("uuid"), json_integer("_j_title_id").alias("title_id"),
        json_string("_j_change_type").alias("change_type"), created.alias("created_at"),
        event_time.alias("event_time"), reason.alias(REASON))


def production_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable production changes, copies removed."""
    records = archive(spark, data_dir, "production_changes").select("partition", "offset", "key", "value")
    parsed = parse_changes(records)
    return distinct_records(parsed.where(F.col(REASON).isNull())).select(*CHANGE_COLUMNS)


def production_changes_stream(spark: SparkSession, data_dir: str, view: str = "production_changes_stream",
                              skipped: dict | None = None) -> DataFrame:
    """Declare the topic as a typed relation queryable from SQL under ``view``.

    Skipped records are counted per reason (one small aggregation), logged,
    and put in ``skipped["by_reason"]`` as a dict when a dict is given.
    """
    records = archive(spark, data_dir, "production_changes").select("partition", "offset", "key", "value")
    parsed = distinct_records(parse_changes(records))
    by_reason = {r[REASON]: r["records"] for r in parsed.where(F.col(REASON).isNotNull())
                 .groupBy(REASON).agg(F.count(F.lit(1)).alias("records")).collect()}
    logging.getLogger(__name__).info("production changes skipped by reason: %s", by_reason)
    if skipped is not None:
        skipped["by_reason"] = by_reason
    return declare_stream(parsed.where(F.col(REASON).isNull()).select(*CHANGE_COLUMNS), view)


def production_changes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per change type and hour of event time (null change types form one group)."""
    counted = tumbling(production_changes(spark, data_dir), ["change_type"], "event_time", "1 hour",
                       [F.count(F.lit(1)).alias("changes")])
    return counted.select("change_type", "window_start", "changes")


def production_changes_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change with its title from the current title table; unknown titles give null."""
    titles = write_table(titles_table(spark, data_dir), scratch_path(spark, "titles_table"))
    changes = production_changes(spark, data_dir)
    joined = join_table(changes, titles.select(F.col("id").alias("title_id"), "title"), ["title_id"], "left")
    return joined.select("partition", "offset", "uuid", "title_id", "change_type", "event_time", "title")


# The same result in DuckDB SQL (tables as views under their names): usable production changes per change type and hour.
PRODUCTION_CHANGES_PER_HOUR_SQL = """
WITH records AS (
    SELECT DISTINCT ON (partition, "offset") TRY(decode(value)) AS txt FROM production_changes
), docs AS (
    SELECT txt,
           json_extract_string(txt, '$.created_at') AS created_at,
           CASE WHEN json_type(txt, '$.change_type') = 'VARCHAR'
                THEN json_extract_string(txt, '$.change_type') END AS change_type
    FROM records
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
      AND json_type(txt, '$.created_at') = 'VARCHAR'
)
SELECT change_type,
       time_bucket(INTERVAL 1 HOUR, try_strptime(created_at, '%Y-%m-%d %H:%M:%S')) AS window_start,
       count(*) AS changes
FROM docs
WHERE regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
  AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
"""
