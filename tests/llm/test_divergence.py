"""Differences between sources against a full count of every word in every source."""

import random
import re
from collections import Counter, defaultdict

from keyflow.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value long, total long"


def plain(rows: list[tuple]) -> list[tuple]:
    unit, counts, docs, found = 10**9, defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    for lang, in_docs in docs.items():
        kept = {t for t, n in in_docs.items() if n >= 3}
        groups = {s: {t: c[t] for t in kept} for (x, s), c in counts.items() if x == lang}
        groups[None] = {t: sum(c[t] for c in groups.values()) for t in kept}
        share = {s: {t: 1 + unit * (n + 1) // (sum(c.values()) + len(kept)) for t, n in c.items()} for s, c in groups.items()}

        def differ(s, o, t):
            return (share[s][t] - share[o][t]) ** 2 // share[o][t]

        for s in groups.keys() - {None}:
            pairs = sorted((-sum(differ(s, o, t) for t in kept), o.encode()) for o in groups.keys() - {s, None})
            terms = sorted((-differ(s, None, t), t.encode()) for t in kept if groups[s][t] and share[s][t] > share[None][t])[:200]
            found += [(lang, s, part, item.decode(), -value, k + 1) for part, best in (("pair", pairs), ("term", terms)) for k, (value, item) in enumerate(best)]
    return found


def test_divergence_matches_full_counts(spark, monkeypatch):
    rng = random.Random(5)
    words = [a + b for a in ("ba", "Do", "ki", "éu", "ß") for b in ("n", "r", "st", "lo", "mi", "KA", "x1", "")]
    rows = []
    for i in range(160):
        source = rng.choice(["a", "b", "c", "d", "é", "", None])
        some = words[ord(source or "z") % 20:][:12]
        text = " ".join(rng.choice(some) for _ in range(rng.choice((0, 3, 30))))
        rows.append((i, text, rng.choice(["en", "en", "en", "fr", None]), source, 1, 2))
    rows += [rows[0], (None, None, None, None, None, None), (900, "12 34", "en", "empty", 0, 0), (901, "only", "xx", "s", 0, 0), (902, None, "xx", "t", 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = sorted(plain(rows))
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == want
    # tiles of few sources and words give the same
    monkeypatch.setattr(divergence, "GROUPS", 2)
    monkeypatch.setattr(divergence, "TERMS", 5)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == want
    assert divergence.source_divergence(docs.where("doc_id < 0")).count() == 0
