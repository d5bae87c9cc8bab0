"""Writing job results: tables, and reading them back."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] | None = None,
                sort_within: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table as written.

    Returning the read-back table lets a job hand its stored result to the
    next step without recomputing the plan that produced it, and cuts lineage.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # an empty result may have no file
