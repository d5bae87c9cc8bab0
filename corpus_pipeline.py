"""From raw documents to packed training sequences, stage by stage.

Every stage is written as Parquet and read again before the next one starts, so a failure costs one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.mixing import mixed_documents
from keyflow.llm.near_duplicates import near_duplicates
from keyflow.llm.packing import packed_sequences, vocabulary
from keyflow.llm.quality import quality_rules
from keyflow.llm.repeats import without_repeats
from keyflow.llm.tables import lookup_side, stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    row = F.xxhash64("doc_id", "text_hash").alias("_row")
    rejected = stored(quality_rules(docs).where("not kept").select(row).distinct(), "rejected")
    return (docs.select("*", F.xxhash64("text").alias("text_hash")).select(*docs.columns, row)
            .join(lookup_side(rejected, F.lit(8)), "_row", "left_anti").drop("_row"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays.

    Rows are told apart by id and text, so a row does not go because another one has its id; of equal rows, one stays.
    """
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(docs.select(F.col("_row").alias("doc_id"), "text")).where("n_links > 0")
    groups = stored(groups.select(F.col("doc_id").alias("_row"), "component_id"), "groups")
    members = groups.join(docs.select("_row", "doc_id"), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("component_id", "first._row", F.lit(True).alias("stays"))
    extra = stored(groups.distinct().join(first, ["component_id", "_row"], "left").where("stays is null").select("_row"), "extra")
    kept = docs.join(lookup_side(extra, F.lit(8)), "_row", "left_anti")
    again = stored(groups.groupBy("_row").count().where("count > 1").join(extra, "_row", "left_anti").select("_row"), "again")
    if again.limit(1).count():
        again = lookup_side(again, F.lit(8))
        kept = kept.join(again, "_row", "left_anti").unionByName(kept.join(again, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.drop("_row")


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Long passages stay only in the first document that has them; documents left without a word go."""
    return (without_repeats(docs).where("n_words > n_removed").withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents of favoured sources repeat, others lose blocks of words."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of a fixed length."""
    return packed_sequences(docs, vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
