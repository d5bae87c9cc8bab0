"""Corpus operators on small invented texts with odd rows: nulls, empty and equal texts, ties, extra columns."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from kneser_ney import KneserNey

from keyflow.llm import language, licenses, mixing, near_duplicates, packing, quality, repeats, sharding

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "su", "ti", "ve") for b in ("", "n", "r", "st", "lo", "mi", "ka", "é")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random prose with copies, near copies, shared passages, runs of one word and edge cases."""
    rng = random.Random(7)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "One", 5: "a b c", 6: "word " * 130, 7: "x " + "word " * 90}
    passage = prose(rng, 70)
    for i in range(8, 60):
        found[i] = prose(rng, rng.choice((4, 6, 9, 12, 60, 150)))
        if i % 5 == 0:
            found[i] += "\n" + passage + " " + prose(rng, 30)
    for i in range(60, 100):
        words = (found[rng.randrange(8, 60)] or "").split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        found[i] = " ".join(words)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3], ("b", "a", None)[i % 3], i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_near_duplicates_match_all_pairs(docs, nothing, texts):
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in split(text)]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for i, j in pairs:
        links[i], links[j] = links[i] + 1, links[j] + 1
        a, b = sorted((root[i], root[j]))
        root = {k: a if r == b else r for k, r in root.items()}
    assert len(pairs) > 20
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i], links[i]) for i in sets}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    want = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 2)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == want


def test_copies_do_not_make_a_list_longer(spark):
    entries = spark.createDataFrame([(1, 10, 5)] * 100 + [(1, 11, 5)] + [(2, 10, 5)] * 3, "key long, node long, n int")
    assert sorted(map(tuple, near_duplicates.shared_lists(entries).collect())) == [(1, 10, 5, 2), (1, 11, 5, 2)]


def test_a_common_phrase_does_not_join_unrelated_sets(spark):
    shared = near_duplicates.SHORT_LIST + 6
    phrase = [(1, node, 400) for node in range(shared)]
    alike = [(key, node, 400) for key in range(2, 40) for node in range(1000, 1000 + shared)]
    lists = near_duplicates.shared_lists(spark.createDataFrame(phrase + alike, "key long, node long, n int"))
    assert {n for r in near_duplicates.may_link(lists).collect() for n in r} == set(range(1000, 1000 + shared))


def test_repeated_passages_match_a_scan_of_all_windows(docs, nothing, texts):
    first: dict[tuple, int] = {}
    want = {}
    for i, text in texts.items():
        words = split(text)
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in repeats.without_repeats(docs, digest=True).collect()}
    assert sum(n > 0 for _, n, _ in want.values()) > 10
    assert got == want
    kept = repeats.without_repeats(docs)
    assert {r["doc_id"]: hashlib.sha256(b" ".join(split(r["text"]))).hexdigest() for r in kept.collect()} == {i: w[2] for i, w in want.items()}
    assert kept.columns == ["doc_id", "lang", "source", "n", "n_words", "n_removed", "text"]
    assert repeats.without_repeats(nothing).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    rng = random.Random(17)
    first, clean, other = (prose(rng, n) for n in (120, 120, 60))
    rows = [(1, first, "x", 0), (5, first, "x", 0), (5, clean, "x", 0), (5, "short", "x", 0), (5, clean, "x", 0), (None, other, None, None), (7, "a " + other, "x", 0)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, at string, copy long")).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["at"]) for r in got) == sorted(
        [("1", 120, 0, "x"), ("5", 120, 120, "x"), ("5", 120, 0, "x"), ("5", 120, 0, "x"), ("5", 1, 0, "x"), ("None", 60, 0, None), ("7", 61, 60, "x")])


def test_passages_behind_runs_of_different_length_repeat(spark):
    rng = random.Random(13)
    passages = [prose(rng, 60) for _ in range(40)]
    rows = [(i + 100 * later, f"{'= ' * (15 if later else 25)}{text}") for later in (0, 1) for i, text in enumerate(passages)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {i: 75 * (i >= 100) for i, _ in rows}


def test_mix_meets_its_targets(docs, nothing, texts):
    pieces = mixing.mixed_documents(docs)
    taken = dict.fromkeys(texts, 0)
    for r in pieces.collect():
        taken[r["doc_id"]] += len(split(r["text"]))
    sizes = {s: sum(len(split(texts[i])) for i in texts if ("b", "a", None)[i % 3] == s) for s in ("a", "b", None)}
    goals = mixing.targets(list(sizes.values()), [5, 2, 1])
    assert sum(goals) == pytest.approx(sum(sizes.values()))
    for (source, size), goal in zip(sizes.items(), goals, strict=True):
        assert sum(n for i, n in taken.items() if ("b", "a", None)[i % 3] == source) == round(goal) <= 3 * size
    assert all(n <= 3 * len(split(texts[i])) for i, n in taken.items())
    assert sorted(map(tuple, mixing.mixed_documents(docs).collect()), key=str) == sorted(map(tuple, pieces.collect()), key=str)
    assert mixing.mixed_documents(nothing).count() == 0


def test_targets_reshare_what_full_sources_leave():
    assert mixing.targets([10, 100, 1000], [5, 2, 1]) == pytest.approx([30, 300, 780])
    assert mixing.targets([0, 5], [5, 2]) == pytest.approx([0, 5])


def test_permutation_hits_every_block_once():
    import numpy as np

    for n in (1, 2, 3, 17, 1000):
        assert sorted(mixing.permute(np.arange(n), n, 5).tolist()) == list(range(n))


def test_pieces_hold_each_texts_ids_once(docs, nothing, texts):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(packing.vocabulary())
    sequences = packing.packed_sequences(docs, packing.vocabulary(), window=64).collect()
    found: dict[int, int] = dict.fromkeys(texts, 0)
    ids: dict[int, list] = {i: [] for i in texts}
    for s in sequences:
        assert s["n_tokens"] == sum(s["lengths"]) == len(s["input_ids"]) // 4 <= 64
        data, at = memoryview(bytes(s["input_ids"])).cast("I").tolist(), 0
        for doc, n in zip(s["doc_ids"], s["lengths"], strict=True):
            ids[doc].append(data[at:at + n])
            at, found[doc] = at + n, found[doc] + n
    for i, text in texts.items():
        want = [*model.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert found[i] == len(want)
        assert sorted(ids[i]) == sorted(want[k:k + 64] for k in range(0, len(want), 64))
    assert sum(s["n_tokens"] for s in sequences) > 0.97 * 64 * len(sequences)
    assert packing.packed_sequences(nothing, packing.vocabulary()).count() == 0


def test_words_encode_as_in_the_whole_text():
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(packing.vocabulary())
    odd = ["It's 12 o'clock, said  NAÏVE Zoë…", "é ́x\r\n日本語 text", "don't <|endoftext|> stop", "a\x0bb\x0cc\x1dd", "🙂🙂 ok",
           "!'street rock'n'roll,ÉTÉ:3a×b", "'<|endoftext|>s <|ENDOFTEXT|>", "e\u0301, =\u0338x", None]
    ids, bounds = packing.WordTokenizer(packing.vocabulary()).encode(pa.array([text or "" for text in odd]))
    for k, text in enumerate(odd):
        assert ids[bounds[k]:bounds[k + 1] - 1].tolist() == model.encode(text or "", add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_window():
    import numpy as np

    number, offset = packing.best_fit(np.array([6, 5, 4, 5, 3, 1]), 10)
    assert (number.tolist(), offset.tolist()) == ([0, 1, 0, 1, 2, 2], [0, 0, 6, 5, 0, 3])


def test_shards_balance_bytes_and_keep_equal_texts_together(docs, nothing, texts):
    from pyspark.sql import functions as F

    rows = docs.select("doc_id", F.xxhash64("text").alias("g"), F.octet_length("text").cast("long").alias("size"))
    got = sharding.balanced_shards(rows, "g", "size", 4, "doc_id").collect()
    assert len(got) == len(texts)
    loads, shard = [0] * 4, {}
    for r in got:
        loads[r["shard"]] += r["size"] or 0
        assert shard.setdefault(texts[r["doc_id"]], r["shard"]) == r["shard"]
    assert max(loads) - min(loads) <= 2
    for k in range(4):
        assert sorted(r["slot"] for r in got if r["shard"] == k) == list(range(sum(r["shard"] == k for r in got)))
    assert sharding.balanced_shards(rows.where("doc_id < 0"), "g", "size", 4, "doc_id").count() == 0


def test_quality_measures_match_plain_counts(docs, nothing, texts):
    got = {r["doc_id"]: r for r in quality.quality_rules(docs).collect()}
    for i, text in texts.items():
        words, lines = split(text), [x for x in (text or "").split("\n") if x.split()]
        at: dict[tuple, list[int]] = {}
        for k in range(len(words) - 4):
            at.setdefault(tuple(words[k:k + 5]), []).append(k)
        repeated = {k + j for starts in at.values() if len(starts) > 1 for k in starts for j in range(5)}
        want = (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert quality.quality_rules(nothing).count() == 0


def test_perplexity_rejects_noise_and_keeps_prose(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 200), "en") for i in range(200)]
    noise = "".join(chr(rng.randrange(33, 127)) + " " * (k % 5 == 4) for k in range(1500))  # made up: random characters
    got = {r["doc_id"]: r["kept"] for r in quality.quality_rules(spark.createDataFrame([*rows, (999, noise, "en")], "doc_id long, text string, lang string")).collect()}
    assert [i for i, kept in got.items() if not kept] == [999]


def test_probabilities_of_a_context_sum_to_one():
    import numpy as np

    text = pa.array(["the cat sat on the mat and the rat sat on the hat"])
    from keyflow.llm.text import text_bytes

    grams, counts = np.unique(quality.codes(*text_bytes(text), 3)[0], return_counts=True)
    model = KneserNey(grams, counts, 3)
    context = np.uint64(int.from_bytes(b"th", "big") << 8)
    assert np.exp(model.log_probability(context + np.arange(256, dtype=np.uint64)).astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_probabilities_match_a_model_in_memory(docs, texts):
    import numpy as np

    from keyflow.llm.text import text_bytes

    code, _ = quality.codes(*text_bytes(pa.array([text or "" for text in texts.values()])), quality.ORDER)
    grams, counts = np.unique(code, return_counts=True)
    got = quality.probabilities(docs).toArrow().sort_by("gram")
    assert (got["gram"].to_pylist(), got["n"].to_pylist()) == (grams.tolist(), counts.tolist())
    assert np.log(got["p"].to_numpy()) == pytest.approx(KneserNey(grams, counts, quality.ORDER).log_probability(grams), abs=1e-4)

    def levels(top: dict[int, int]) -> list[dict[int, int]]:
        found = [top]
        for k in range(quality.ORDER - 1, 0, -1):
            found.append(Counter(g & ((1 << 8 * k) - 1) for g in found[-1]))
        return found[::-1]

    top = dict(zip(grams.tolist(), counts.tolist(), strict=True))
    off = [[0, *quality.discounts([sum(n == i for n in level.values()) for i in (1, 2, 3, 4)])] for level in levels(top)]
    for k in range(0, len(grams), len(grams) // 12):
        left = Counter(top)
        left[int(grams[k])] -= 1
        p = 1 / 256
        for size, (level, taken) in enumerate(zip(levels(+left), off, strict=True), 1):
            gram = int(grams[k]) & ((1 << 8 * size) - 1)
            beside = [n for g, n in level.items() if g >> 8 == gram >> 8]
            n = level.get(gram, 0)
            if beside:
                p = (n - taken[min(n, 3)] + sum(taken[min(b, 3)] for b in beside) * p) / sum(beside)
        assert got["apart"][k].as_py() == pytest.approx(p)


def test_joined_costs_equal_held_ones(docs, monkeypatch):
    def found() -> list[tuple]:
        return sorted(map(tuple, quality.measured(docs).select("doc_id", "log_perplexity", "letter_cost").collect()))

    held = found()
    for frequent in (500, 0):
        monkeypatch.setattr(quality, "FREQUENT", frequent)
        assert found() == held


def test_perplexity_rejects_known_words_in_senseless_order(spark):
    rng = random.Random(11)
    follow = {w: rng.sample(WORDS, 6) for w in WORDS}

    def sentence(n: int) -> list[str]:
        found = [rng.choice(WORDS)]
        while len(found) < n:
            found.append(rng.choice(follow[found[-1]]))
        return found

    rows = [(i, " ".join(sentence(200)), "en") for i in range(300)]
    for i in range(300, 310):  # made up: the same words, shuffled
        words = sentence(200)
        rng.shuffle(words)
        rows.append((i, " ".join(words), "en"))
    got = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted(r["doc_id"] for r in got if not r["kept"]) == list(range(300, 310))


def test_perplexity_rejects_short_texts_with_symbols_between_words(spark):
    rng = random.Random(12)
    rows = [(i, prose(rng, rng.randrange(40, 60)), "en") for i in range(400)]
    for i in range(400, 420):  # made up: littered with symbols, or the remains of a table
        marks = ("&&&", "***", "%%%", "$$$") if i % 2 else (" |",)
        rows.append((i, " ".join(w + rng.choice(marks) for w in prose(rng, rng.randrange(40, 60)).split()), "en"))
    got = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted(r["doc_id"] for r in got if not r["kept"]) == list(range(400, 420))


def test_perplexity_rejects_patterns_and_keeps_copies(spark):
    rng = random.Random(12)
    clean = prose(rng, 300)
    near = [" ".join(rng.choice(WORDS) if rng.random() < 0.02 else w for w in clean.split()) for _ in range(15)]
    pattern = " ".join(f"ba {k} do ki lu" for k in range(1000, 1400))  # every window of five words holds a new number
    texts = [pattern, *[clean] * 15, *near, *(prose(rng, rng.choice((60, 300, 900))) for _ in range(250))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in quality.quality_rules(docs).collect()}
    assert not got[0]["base_failed"]
    assert [i for i, r in got.items() if not r["kept"]] == [0]


def test_licenses(spark):
    rows = [(1, "Released under the MIT License."), (2, "released under teh mit licence"), (3, "CC-BY cc by, permit license"), (4, None),
            (5, "The GNU General\nPublic License; apache  license")]
    got = {r["doc_id"]: r for r in licenses.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    exact = {i: sorted((s["label"], s["first_word"]) for s in r["spans"] if s["phrase"] and not s["edits"]) for i, r in got.items()}
    assert exact == {1: [("mit", 3)], 2: [], 3: [("cc-by", 0), ("cc-by", 2)], 4: [], 5: [("apache", 5), ("gpl", 1)]}
    assert {s["label"] for s in got[2]["spans"]} == {"mit"}
    assert all(s["edits"] > 0 for s in got[2]["spans"])
    assert got[4]["n_words"] == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"aa": ("ba", "do", "ki", "lu"), "bb": ("xe", "wy", "qo", "zu")}
    rows = [(i, " ".join(rng.choice(p) + rng.choice(p) for _ in range(20)), lang) for i, (lang, p) in enumerate(list(parts.items()) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 2 = 0 or doc_id % 3 = 0"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, model).collect()}
    assert got == {i: lang for i, _, lang in rows}
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {tuple(r) for r in language.predict(odd, model).collect()} == {(k, "und", 0.0) for k in (1, 2, 3)}
    assert language.fit(docs.where("doc_id < 0")) is None
