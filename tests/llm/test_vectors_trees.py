"""Exact vector search against a full comparison, and conversations read back from their formatted text."""

import hashlib

import numpy as np

from keyflow.llm import conversations, nearest


def test_nearest_matches_full_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.integers(-60, 60, (6, 12))
    vectors = np.repeat(centres, 30, axis=0) + rng.integers(-4, 5, (180, 12))
    vectors[40:60] = vectors[40]  # ties
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<long>").repartition(4)
    monkeypatch.setattr(nearest, "BLOCK", 16)
    got = sorted(map(tuple, nearest.nearest(df, df.where("vec_id % 10 = 0"), 7).collect()))
    want = []
    for q in range(0, 180, 10):
        score = vectors @ vectors[q]
        best = [k for k in np.lexsort((np.arange(180), -score)) if k != q][:7]
        want += [(q, r + 1, int(k), int(score[k])) for r, k in enumerate(best)]
    assert got == want
    assert nearest.nearest(df.where("vec_id < 0"), df.where("vec_id < 0"), 7).count() == 0


def test_bounds_never_undercut_the_inner_product():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 10))
    for segments in (1, 3, 10):
        s = nearest.summary(x, segments)
        assert (s @ s.T >= x @ x.T - 1e-9).all()


def test_conversations_read_back(spark):
    # made up for the test: texts that imitate the template's own markers
    tricky = ["</turn>", r"\</turn> \\<turn:x>", "\n</turn>\n<turn:user>\nhi", "", None, "\\", "é🙂"]
    rows = [(c, t, role, text) for c in range(3) for t, (role, text) in enumerate(zip(["user", "assistant"] * 4, tricky[c:] + tricky[:c]))]
    turns = spark.createDataFrame([*rows, (9, None, None, None)], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversations.conversation_digests(turns).collect()}
    assert set(got) == {0, 1, 2, 9}
    for c in range(3):
        own = [(role, text or "") for k, _, role, text in rows if k == c]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[c]["n_turns"] == len(own)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_branches_are_ranked_and_cycles_have_none(spark):
    rows = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 5.0), (4, 2, 9.0), (5, 99, 1.0), (6, 7, 1.0), (7, 6, 1.0), (8, 7, None)]
    messages = spark.createDataFrame(rows, "id long, parent long, score double")
    paths: dict[tuple, list] = {}
    for r in conversations.branches(messages).orderBy("back").collect():
        paths.setdefault((r["root"], r["rank"]), []).append(r["id"])
    assert paths == {(1, 1): [4, 2, 1], (1, 2): [3, 1], (5, 1): [5]}
    assert {r["leaf"] for r in conversations.branches(messages, keep=1).collect()} == {4, 5}
