"""The near-duplicate stage on rows that share ids."""

import random

import corpus_pipeline


def test_rows_stay_unless_their_own_text_is_a_copy(spark):
    rng = random.Random(1)
    one, two, three = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(3))
    rows = [(3, one), (8, one), (8, two), (9, two + " more"), (9, three), (9, three), (None, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(3, one), (8, two), (9, three), (None, None), (4, "")], key=str)
