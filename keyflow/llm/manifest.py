"""Merkle manifest of a dataset: one hash for all rows, and for every row the proof that it belongs to them.

Rows of a source, in the order of their ids, are the leaves of a tree in which every ``FANOUT`` consecutive nodes
have one parent; the roots of the sources, in the order of the sources, are the leaves of another one.  A
conditional aggregate per slot spreads a parent's children into columns.  All columns together
give the parent's hash; all but a child's own slot are its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored

FANOUT = 3
#: Levels that are built between two shuffles; a task's group then holds at most ``FANOUT ** LEVELS`` nodes.
LEVELS = 6
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_hash(**changed: Column) -> Column:
    """SHA-256 of a row's ``FIELDS``, each as ``-`` if null, else its length in bytes, a colon and the value.

    A column given by name takes the place of the row's own.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, each row's number from 0 in its tree, and ``size``, the tree's rows.

    Rows are sorted by range over all tasks, so a tree with most of the rows is spread too; each range then starts where the ranges
    before it end.
    """
    ranges = stored(rows.repartitionByRange(tree, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy(F.col(tree).alias("_tree"), F.col("_range").alias("_part")).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy("_tree")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (sizes.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn("size", F.sum("_n").over(whole)).drop("_n"))
    inside = F.row_number().over(Window.partitionBy(tree, "_range").orderBy(*order)) - 1
    return (ranges.withColumn("_inside", inside).join(sizes, F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_range") == F.col("_part")))
            .withColumn("place", F.col("_first") + F.col("_inside")).drop("_range", "_inside", "_tree", "_part", "_first"))


def with_proofs(nodes: DataFrame, tree: str) -> DataFrame:
    """Add ``root`` and ``steps`` to ``nodes(tree, place, size, hash)``.

    ``steps`` holds, level by level, the siblings to the ``left`` and ``right`` of the row's ancestor.  A tree of one node has no steps.
    """
    ups = [f"_up{k}" for k in range(LEVELS + 1)]
    for k, up in enumerate(ups):
        nodes = nodes.withColumn(up, F.floor(F.col("place") / FANOUT ** k) if k else F.col("place"))
    nodes = nodes.repartition(tree, ups[-1]).withColumn("_hash", F.col("hash"))
    steps = []
    for k in range(LEVELS):
        # partitioned by all ancestors, the highest first: rows sorted once suit every level
        parent = Window.partitionBy(tree, *reversed(ups[k + 1:]))
        slot, exists = F.col(ups[k]) % FANOUT, F.col("size") > FANOUT ** k
        slots = [f"_slot{k}_{j}" for j in range(FANOUT)]
        for j, name in enumerate(slots):
            nodes = nodes.withColumn(name, F.coalesce(F.max(F.when(slot == j, F.col("_hash"))).over(parent), F.lit("")))
        nodes = nodes.withColumn("_hash", F.when(exists, F.sha2(F.concat(*slots), 256)).otherwise(F.col("_hash")))
        left, right = (F.concat(*(F.when(side, F.col(name)).otherwise("") for side, name in zip(sides, slots, strict=True)))
                       for sides in ([slot > j for j in range(FANOUT)], [slot < j for j in range(FANOUT)]))
        steps.append(F.when(exists, F.struct(left.alias("left"), right.alias("right"))))
    found = nodes.withColumn("steps", F.filter(F.array(*steps), lambda s: s.isNotNull())).drop(*(f"_slot{k}_{j}" for k in range(LEVELS) for j in range(FANOUT)))
    found = stored(found.drop(*ups[:-1]), "proofs")
    if not found.where(F.col("size") > FANOUT ** LEVELS).limit(1).count():
        return found.withColumnRenamed("_hash", "root").drop(ups[-1])
    above = found.where(F.col("place") % FANOUT ** LEVELS == 0).select(
        tree, F.col(ups[-1]).alias("place"), F.ceil(F.col("size") / FANOUT ** LEVELS).alias("size"), F.col("_hash").alias("hash"))
    above = with_proofs(above, tree).select(F.col(tree).alias("_tree"), F.col("place").alias("_place"), "root", F.col("steps").alias("_above"))
    return (found.join(above, F.col(tree).eqNullSafe(F.col("_tree")) & (F.col(ups[-1]) == F.col("_place")))
            .withColumn("steps", F.concat("steps", "_above")).drop("_tree", "_place", "_above", "_hash", ups[-1]))


def manifest(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to ``leaves(doc_id, source, leaf)``; other columns stay unless they have one of these names.

    ``steps`` leads from the leaf over its source's ``subroot`` to the ``root`` of all.  A null source or id comes first; rows
    with one id are ordered by their hashes, so equal rows are leaves of their own and their order does not matter.
    An empty table gives an empty manifest.
    """
    given, added = ["doc_id", "source", "leaf"], ["subroot", "root", "steps"]
    others = [name for name in leaves.columns if name not in given + added]
    nodes = leaves.select(*given, F.col("leaf").alias("hash"), *(F.col(f"`{name}`").alias(f"_other{k}") for k, name in enumerate(others)))
    within = with_proofs(numbered(nodes, "source", ["doc_id", "leaf"]), "source")
    within = within.withColumnRenamed("root", "subroot")
    roots = within.where("place = 0").select(F.lit(0).alias("all"), F.col("source").alias("_source"), F.col("subroot").alias("hash"))
    roots = with_proofs(numbered(roots, "all", ["_source"]), "all").select("_source", "root", F.col("steps").alias("_above"))
    return (within.join(roots, F.col("source").eqNullSafe(F.col("_source"))).withColumn("steps", F.concat("steps", "_above"))
            .select(*given, *(F.col(f"_other{k}").alias(name) for k, name in enumerate(others)), *added))


def proof_hash(steps: str = "steps") -> Column:
    """SHA-256 of all siblings from a leaf to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s.left, s.right)), ""), 256)


def folded_root(leaf: str | Column, steps: str = "steps") -> Column:
    """The root that a row with this leaf hash leads to; it equals the manifest's root only for the row as it was recorded."""
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: F.sha2(F.concat(s.left, node, s.right), 256))
