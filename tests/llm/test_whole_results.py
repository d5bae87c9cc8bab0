"""Final columns of corpus operators on small invented tables, against slow and plain computations."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import language, licenses, mixing, nearest, packing, sharding

NOISE = ["a", "permit", "the", "license", "bit", "code", "under", "é", "2"]


def misspelled(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        k = rng.randrange(len(text))
        text = text[:k] + rng.choice(["", "x", text[k] + "q"]) + text[k + 1:]
    return text


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Notices with made-up misspellings between other words, equal texts, and texts without words."""
    rng, notices = random.Random(3), [*licenses.PHRASES, *licenses.NOTICES]
    found: list[str | None] = [None, "", " \n", "bit license", "fit license, mit license", "MIT License"]
    for k in range(90):
        parts = [rng.choice(NOISE) for _ in range(rng.choice((3, 8, 400)))]
        if k % 3:
            parts.insert(rng.randrange(len(parts)), misspelled(rng, rng.choice(notices), k % 5))
        found.append(" ".join(parts))
    return found + found[:20]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, ("en", "fr")[i % 2], ("b", "a", "c", None)[i % 7 % 4]) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_licenses_match_a_slow_scan(spark, folder, texts):
    got = {r["doc_id"]: r for r in licenses.license_scan(spark, folder).collect()}
    names = {n.decode() for n in licenses.NAMES}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        exact = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                 if words[k:k + phrase.count(" ") + 1] == phrase.split()]
        labels = {label for _, label in exact}
        if len(words) < 40:
            for notice, label in [*licenses.PHRASES.items(), *licenses.NOTICES.items()]:
                errors = len(notice) // licenses.CHARS_PER_ERROR
                for a in range(len(words)):
                    for b in range(a + 1, len(words) + 1):
                        part = " ".join(words[a:b])
                        if (abs(len(part) - len(notice)) <= errors and names & set(notice.split()) <= set(words[a:b])
                                and distance(part, notice) <= errors):
                            labels.add(label)
            assert got[i]["labels"] == ",".join(sorted(labels)), text
        starts = [k for k, _ in exact]
        assert (got[i]["n_words"], got[i]["n_base"], got[i]["base_labels"]) == (len(words), len(exact), ",".join(sorted({x for _, x in exact})))
        assert (got[i]["first_word"], got[i]["last_word"]) == (min(starts, default=None), max(starts, default=None))
    assert got[3]["labels"] == ""


def test_mix_matches_slots_drawn_one_by_one(spark, folder, texts, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_RANGE", 2)
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("size", mixing.word_count())
    laid, _ = mixing.mixed_pieces(docs)
    lines: dict[int, list] = {}
    for r in laid.collect():
        lines.setdefault(r["source_no"], []).append(r)
    taken = Counter()
    for source, rows in lines.items():
        words = [r["doc_id"] for r in sorted(rows, key=lambda r: r["start"]) for _ in range(r["size"])]
        step, left, turn = mixing.BLOCK_WORDS, round(rows[0]["target"]), 0
        assert len(words) == rows[0]["source_size"]
        last = -(-len(words) // step) - 1
        while left:
            for place in range(last + 1):
                block = place if place == last else int(mixing.permute(np.array([place]), last, 1000 * (source + 1) + turn)[0])
                part = words[block * step:(block + 1) * step][:left]
                taken.update(part)
                left -= len(part)
            turn += 1
    got = {r["doc_id"]: r for r in mixing.mix_documents(spark, folder).collect()}
    assert len(got) == len(texts)
    assert {i: r["taken"] for i, r in got.items()} == {i: taken[i] for i in got}
    assert all(r["size"] == len((texts[i] or "").encode().split()) for i, r in got.items())


def test_mix_keeps_columns_with_any_name(spark):
    names = ["doc_id", "source", "text", "size", "start", "target", "pass", "source_no", "row", "_taken", "block"]
    rows = [(i, "a", "one two three", *[f"{n}{i}" for n in names[3:]]) for i in range(4)]
    got = mixing.mixed_documents(spark.createDataFrame(rows, names))
    assert got.columns == names
    assert set(map(tuple, got.collect())) == set(rows)


def test_shards_match_plain_differencing(spark, folder, texts):
    rng = random.Random(2)
    for shards, n in ((2, 9), (3, 40), (7, 5), (5, 200)):
        sizes = [rng.choice((1, 5, rng.randrange(1000))) for _ in range(n)]
        parts = [[s] + [0] * (shards - 1) for s in sizes]
        while len(parts) > 1:  # a list is sorted anew for every pair; equal spreads keep their order
            a, b = sorted(range(len(parts)), key=lambda i: parts[i][-1] - parts[i][0])[:2]
            parts[a] = sorted((x + y for x, y in zip(parts[a], reversed(parts[b]), strict=True)), reverse=True)
            del parts[b]
        sums = [0] * shards
        for size, shard in zip(sizes, sharding.differencing(sizes, shards), strict=True):
            sums[shard] += size
        assert sorted(sums, reverse=True) == parts[0]
    got = sharding.shard_documents(spark, folder, 4).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    slots: dict[int, list] = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len({(texts[r["doc_id"]] or "", r["shard"]) for r in got}) == len({t or "" for t in texts})


def test_packing_matches_a_linear_best_fit(spark, folder, texts):
    rng = np.random.default_rng(6)
    for n in (0, 1, 50, 600):
        lengths = rng.integers(1, 65, n)
        room: list[int] = []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [k for k, free in enumerate(room) if free >= length]
            if not fits:
                fits = [len(room)]
                room.append(64)
            room[min(fits, key=lambda k: room[k])] -= length
        number, offset = packing.best_fit(lengths, 64)
        filled = np.bincount(number, lengths, minlength=len(room)).astype(int)
        assert sorted(64 - filled) == sorted(room)
        for k in range(len(room)):
            own = np.argsort(offset[number == k])
            assert (np.cumsum(lengths[number == k][own]) - lengths[number == k][own] == offset[number == k][own]).all()

    from tokenizers import Tokenizer

    model = Tokenizer.from_file(packing.vocabulary())
    for r in packing.pack_documents(spark, folder).collect():
        ids = [*model.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, packing.END_ID]
        piece = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
        assert (len(piece), len(ids), zlib.crc32(piece.tobytes())) == (r["length"], r["doc_tokens"], r["ids_crc32"])


def test_language_scores_match_a_plain_kernel_regression(spark, folder, texts):
    rng = random.Random(8)
    own = {"x": ("ba", "do", "ki", "É"), "y": ("xe", "wy", "do", "zu")}
    rows = [("".join(rng.choice(p) + rng.choice(("", " ", "!")) for _ in range(25)), lang) for lang, p in own.items() for _ in range(25)]

    def grams(text: str) -> set[str]:
        text = "".join(c if c.isalpha() else " " for c in re.sub("[A-Z]", lambda m: m.group().lower(), text))
        return {text[k:k + n] for n in (1, 2, 3) for k in range(len(text) - n + 1)}

    sets = [grams(t) for t, _ in rows]
    shared = np.array([[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets] for a in sets]) + 1
    train, test = np.arange(50) % 5 > 0, np.arange(50) % 5 == 0
    y = np.array([[lang == k for k in "xy"] for _, lang in rows], float)
    n = train.sum()
    want = shared[test][:, train] @ np.linalg.solve(shared[train][:, train] + language.RIDGE / 2 * np.eye(n), y[train])
    filled = language.presence(pa.array([t for t, _ in rows]))
    model = language.Model(filled[train], [lang for (_, lang), t in zip(rows, train, strict=True) if t])
    assert model.scores(filled[test]) == pytest.approx(want, abs=0.02)

    got = {r["doc_id"]: r for r in language.languages(spark, folder).collect()}
    assert {i: r["held_out"] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(texts))}
    assert all((r["lang_pred"] == "und") == (not re.search("[^\\W\\d_]", texts[i] or "")) and 0 <= r["score"] <= 1 for i, r in got.items())


def test_embeddings_without_id_or_number_take_no_part(spark, tmp_path):
    nan = float("nan")
    rows = [(0, [1.0, 0.5]), (20, [0.99, -1.0]), (3, [2.0, 0.0]), (3, [-1.0, 0.0]), (None, [9.0, 9.0]), (5, None), (6, [nan, 1.0]), (7, [None, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(map(tuple, nearest.nearest_embeddings(spark, str(tmp_path)).collect()))
    assert got == [(0, 1, 20, 64 * 63 - 32 * 64), (0, 2, 3, -64 * 64), (20, 1, 0, 64 * 63 - 32 * 64), (20, 2, 3, -64 * 63)]
