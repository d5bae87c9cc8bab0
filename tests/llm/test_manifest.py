"""The Merkle manifest against a tree built in memory."""

import hashlib
import random

from pyspark.sql import functions as F

from keyflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, size long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf the siblings on both sides, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 3 * 3:k // 3 * 3 + 3]
            paths[i].append(("".join(run[:k % 3]), "".join(run[k % 3 + 1:])))
            at[i] = k // 3
        nodes = [sha("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def by_null_first(value) -> tuple:
    return value is not None, value.encode() if isinstance(value, str) else value or 0


def test_manifest_matches_a_tree_in_memory(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i if i % 9 else i // 2, rng.choice(["web", "web", "web", "é", "", None]), None, i, rng.choice(["a\nb", "", None, "é" * i]), "own", i)
            for i in range(90)]
    rows += [rows[4], rows[4], (None, "web", None, None, None, None, None), (1, "alone", "en", 1, "x", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want, tops, sources = [], [], sorted({r[1] for r in rows}, key=by_null_first)
    trees = {s: sorted((by_null_first(r[0]), leaf(r), r[0]) for r in rows if r[1] == s) for s in sources}
    for s in sources:
        tops.append(climb([h for _, h, _ in trees[s]])[0])
    root, above = climb(tops)
    for s, top, path in zip(sources, tops, above):
        for (_, h, i), steps in zip(trees[s], climb([h for _, h, _ in trees[s]])[1]):
            want.append((str(i), h, top, root, sha("".join(a + b for a, b in steps + path)), root))
    monkeypatch.setattr(manifest, "LEVELS", 2)  # several rounds even for few rows
    found = manifest.manifest(docs.withColumn("leaf", manifest.leaf_hash()))
    assert found.columns == ["doc_id", "source", "leaf", "lang", "n_chars", "text", "size", "subroot", "root", "steps"]
    got = found.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root", manifest.proof_hash(), manifest.folded_root("leaf"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    other = found.where(manifest.folded_root(F.sha2("leaf", 256)) == F.col("root"))
    assert other.count() == 0


def test_manifest_of_nothing_is_empty(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA).withColumn("leaf", manifest.leaf_hash())).count() == 0
