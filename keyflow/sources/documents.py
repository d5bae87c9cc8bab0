"""Document collections: one JSON document per row, replaced by ``_id``.

With the MongoDB Spark connector installed, :func:`write_documents` upserts
into a collection by ``_id``.  Without it, a collection is a folder: each load
adds a sub-folder of JSON documents, and :func:`read_documents` keeps one
document per ``_id`` (the one from the latest load), so replaying a load never
adds documents.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = "_id"


def document_id(*cols: str, sep: str = "/") -> "F.Column":
    """A stable document id from the columns that identify the source record."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in cols])


def write_documents(df: DataFrame, path: str | None = None, *, uri: str | None = None,
                    database: str | None = None, collection: str | None = None) -> None:
    """Load documents; an existing document with the same ``_id`` is replaced."""
    if ID not in df.columns:
        raise ValueError("documents need an _id column")
    if uri:
        (df.write.format("mongodb").mode("append")
         .option("connection.uri", uri).option("database", database).option("collection", collection)
         .option("operationType", "replace").option("idFieldList", ID).save())
        return
    load = f"load={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    (df.write.mode("errorifexists").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
     .json(os.path.join(path, load)))


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The collection's current documents: the latest load of each ``_id``.

    ``schema`` gives the document fields with their types (timestamps come
    back as timestamps).
    """
    reader = spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
    raw = reader.json(path).withColumn("_load", F.input_file_name())
    latest = raw.groupBy(ID).agg(F.max_by(F.struct(*schema.names), F.col("_load")).alias("_doc"))
    return latest.select(*[F.col(f"_doc.{n}").alias(n) for n in schema.names])


def count_documents(docs: DataFrame, by: str | None = None) -> DataFrame:
    """Number of documents in the collection, optionally per value of ``by``."""
    if by:
        return docs.groupBy(by).agg(F.count(F.lit(1)).alias("documents"))
    return docs.agg(F.count(F.lit(1)).alias("documents"))
