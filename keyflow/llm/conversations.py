"""Training conversations from reply trees, with DataFrame operations only.

A message names the message it answers.  Self-joins that double their reach every
round (parent, grandparent, ...) find each branch's root, length and score, and
then list the messages of the chosen branches; a branch of n messages takes log2(n) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored

OPEN, CLOSE = "<turn:", "\n</turn>\n"
#: A marker inside a text gets one more backslash in front; reading takes it off again.
MARKER = r"(?<!\\)(\\*+</?turn)"
ESCAPED = r"(?<!\\)\\(\\*+</?turn)"
TURN = r"(?s)<turn:([^>]*)>\n(.*?)\n</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARKER, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1")


def branches(messages: DataFrame, keep: int | None = None) -> DataFrame:
    """Root-to-leaf paths of ``messages(id, parent, score)``: ``leaf, root, rank, path_score, id, back``.

    ``back`` counts from the leaf.  Each tree's branches are ranked by mean score, then length, then leaf id;
    ``keep`` limits them to the best.  A null score counts as 0.  A message whose parent is null or
    missing is a root; of rows with the same id one stays.  Messages on a cycle, or below one,
    have no root and so no path.
    """
    messages = messages.groupBy("id").agg(F.min(F.struct("parent", "score")).alias("m")).select("id", "m.*")
    # only messages that still have a parent are joined: all others would meet in one task
    ids = messages.select(F.col("id").alias("parent"), F.lit(True).alias("_there"))
    answers = messages.where("parent is not null").join(ids, "parent", "left").unionByName(
        messages.where("parent is null").withColumn("_there", F.lit(False)))
    step = answers.select(
        "id", F.when(F.col("_there"), F.col("parent")).alias("up"), F.col("id").alias("root"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).cast("long").alias("n"))
    steps, waiting = [], None
    while True:
        step = stored(step, "reach")
        steps.append(step)
        left = step.where("up is not null").count()
        if left in (0, waiting):
            break
        waiting = left
        far = step.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("root").alias("_root"),
                          F.col("total").alias("_total"), F.col("n").alias("_n"))
        more = F.col("_n").isNotNull()
        further = step.where("up is not null").join(far, "up", "left").select(
            "id", F.col("_up").alias("up"), F.when(more, F.col("_root")).otherwise(F.col("root")).alias("root"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"))
        step = further.unionByName(step.where("up is null"))
    inner = messages.select(F.col("parent").alias("id")).where("id is not null").distinct()
    leaves = (steps[-1].where("up is null").join(inner, "id", "left_anti")
              .select(F.col("id").alias("leaf"), "root", (F.col("total") / F.col("n")).alias("path_score"), "n"))
    best = Window.partitionBy("root").orderBy(F.desc("path_score"), F.desc("n"), "leaf")
    leaves = leaves.withColumn("rank", F.row_number().over(best))
    if keep is not None:
        leaves = leaves.where(F.col("rank") <= keep)
    paths = leaves.select("leaf", "root", "rank", "path_score", F.col("leaf").alias("id"), F.lit(0).cast("long").alias("back"))
    for k, jump in enumerate(steps):
        here, there = F.struct("id", "back"), F.struct(F.col("up").alias("id"), (F.col("back") + 2**k).alias("back"))
        paths = (paths.join(jump.select("id", "up"), "id")
                 .select("leaf", "root", "rank", "path_score",
                         F.explode(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("m"))
                 .select("leaf", "root", "rank", "path_score", "m.*"))
    return paths


def formatted(messages: DataFrame, keep: int | None = None, learn: str = "assistant") -> DataFrame:
    """Format the branches of ``messages(id, parent, score, role, text)`` as one conversation each.

    Returns ``leaf, root, rank, path_score, text, loss_spans``: spans of the texts of role ``learn`` as
    (start, length) in code points, markers excluded.  Null roles and texts are empty.
    """
    body = messages.groupBy("id").agg(F.min(F.struct("parent", "score", "role", "text")).alias("m")).select("id", "m.role", "m.text")
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(OPEN), F.url_encode(role), F.lit(">\n"))
    body = body.select("id", F.concat(head, text, F.lit(CLOSE)).alias("piece"), F.char_length(head).alias("head"),
                       F.char_length(text).alias("length"), (role == learn).alias("learn"))
    before = Window.partitionBy("leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    placed = branches(messages, keep).join(body, "id").withColumn(
        "start", F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0)) + F.col("head"))
    turn = F.struct("start", "length", "learn", "piece")
    return (placed.groupBy("leaf", "root", "rank", "path_score").agg(F.array_sort(F.collect_list(turn)).alias("t"))
            .select("leaf", "root", "rank", "path_score", F.array_join("t.piece", "").alias("text"),
                    F.transform(F.filter("t", lambda x: x["learn"]), lambda x: F.struct(x["start"], x["length"])).alias("loss_spans")))


def chains(turns: DataFrame) -> DataFrame:
    """Plain conversations ``(conv_id, turn, role, text)`` as messages that each answer the one before.

    Rows are ordered by turn (null first), ties by role and text; repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order)
    return turns.select("conv_id", "role", "text", number.alias("n")).select(
        F.struct("conv_id", "n").alias("id"), F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n"))).alias("parent"),
        F.lit(0.0).alias("score"), "role", "text")


def read_back(conversations: DataFrame) -> DataFrame:
    """Turns and learned text as a trainer reads them from ``text`` and ``loss_spans``, with checksums."""
    roles = F.regexp_extract_all("text", F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all("text", F.lit(TURN), F.lit(2))
    turns = F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")), lambda t: F.concat(
        F.url_decode(t["role"]), F.lit("\n"), unescape(t["text"]), F.lit("\n")))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("text"), s["start"] + 1, s["length"]))), "")
    return conversations.select("leaf", "text", turns.alias("turns"), learned.alias("learned")).select(
        F.col("leaf.conv_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe each as it reads back: turns, learned text, length."""
    return read_back(formatted(stored(chains(turns), "messages")))
