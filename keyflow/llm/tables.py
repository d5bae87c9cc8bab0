"""Steps several operators share: stored tables, joins with small sides, linked groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.session import scratch_path

BROADCAST_BYTES = 32 << 20
LANES = 1024
BATCH_ROWS = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared working folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its running tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_side(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Mark a stored table for broadcast if all of it, by its measured bytes, is small.

    Beyond ``BROADCAST_BYTES`` the table stays as it is and the join shuffles.
    """
    size = df.agg(F.sum(row_bytes + 32)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def spread(df: DataFrame) -> DataFrame:
    """Prepare a table for a Python step: the package on the executors, and batches of few rows.

    Texts can be long, and both the executor and its Python worker hold whole batches.  A session's own
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` stays unless it is Spark's default.
    """
    from keyflow.session import ship_package

    ship_package(df.sparkSession)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if df.sparkSession.conf.get(size, "10000") == "10000":
        df.sparkSession.conf.set(size, str(BATCH_ROWS))
    return df


def running_start(rows: DataFrame, within: str, weight: Column, name: str, order: str) -> DataFrame:
    """Add each row's start on a line that holds the rows of its ``within`` value end to end.

    A row takes ``weight`` of the line; with weight 1 the starts number the rows from
    0.  Rows are laid out in ``LANES`` lanes by a hash of ``order``, so a value with most
    of the rows is spread over many tasks.
    """
    rows = rows.withColumn("_lane", F.pmod(F.xxhash64(order), F.lit(LANES))).withColumn("_weight", weight)
    lanes = rows.groupBy(within, "_lane").agg(F.sum("_weight").alias("_all"))
    before = Window.partitionBy(within).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.select(within, "_lane", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(within, "_lane").orderBy(order, "_weight").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn(name, F.coalesce(F.sum("_weight").over(inside), F.lit(0))).join(lanes, [within, "_lane"])
            .withColumn(name, (F.col(name) + F.col("_first")).cast("long")).drop("_lane", "_first", "_weight"))


def linked_groups(edges: DataFrame) -> DataFrame:
    """Connected components: ``(node, root)`` for every node of ``edges(a, b)``, root the smallest node.

    Each round points every node to the smallest node it has seen next to it, then
    links those two instead, so distances to the root shrink by a factor
    every round.  Only (node, smaller neighbour) rows travel, and each is
    reduced before the shuffle, so a node with very many links costs no more
    than its rows.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # every node's neighbours, larger to smaller: connect the larger ones to the smallest
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # then every node's smaller neighbours, itself included, to the smallest of them
        large = stored(large, "links")
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        after = (large.join(small, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        after = stored(after, "links")
        if same_rows(edges, after):
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges = after


def same_rows(x: DataFrame, y: DataFrame) -> bool:
    """Whether two tables of distinct links hold the same rows, by count and order-free checksum."""
    def digest(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    return tuple(digest(x)) == tuple(digest(y))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
