"""The audit of sources against plain counting, on texts with terms of every length."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from jamcast.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def documents() -> list[tuple]:
    rng = random.Random(8)
    alphabet = "abcdefghijklmnopqrstuvwxyzABCéñß☃中"
    words = ["".join(rng.choices(alphabet, k=n)) for n in [*range(1, 40), *range(1, 18), 70, 200] for _ in range(2)]
    words += [words[40] + "a", words[40] + "b", "ab", "abab", "ababababa", "ababababb"]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice(["web", "web", "books", "", "news", None])
        own = words[(len(str(lang)) + len(str(source))) % 7::2] if i % 3 else words
        rows.append((lang, source, "".join(w + rng.choice([" ", "-", "_9", "\n", "\x00", "@"]) for w in rng.choices(own, k=rng.randint(0, 60)))))
    return [*rows, *rows[:9], ("en", "silent", None), ("en", "silent", "1 2 3"), ("fr", "a", "seul"), ("fr", "b", ""), ("xx", "one", "alone")]


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, seen = {}, Counter()
    for lang, source, text in (tuple(v or "" for v in row) for row in rows):
        terms = TERM.findall(text.translate(LOWER))
        counts.setdefault((lang, source), Counter()).update(terms)
        seen.update((lang, t) for t in set(terms))
    out = set()
    for lang in {g[0] for g in counts}:
        kept = [t for (of, t), n in seen.items() if of == lang and n >= least]

        def shares(count: Counter, kept=kept) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {source: shares(c) for (of, source), c in counts.items() if of == lang}
        whole = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            marks = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("tile, block", [(64, 4096), (2, 16)])
def test_audit_equals_counting(spark, monkeypatch, tile, block):
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    rows = documents()
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, place int").repartition(5)
    found = [tuple(r) for r in divergence.audit_sources(frame).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 10, 10)


def test_radix_order_is_stable():
    rng = np.random.default_rng(2)
    first, second = rng.integers(0, 5, 3000).astype(np.uint32), rng.integers(0, 2**63, 3000).astype(np.uint64) & np.uint64(0xFF0000000000FF00)
    assert np.array_equal(divergence.radix_order([(first, 2), (second, 4)]), np.lexsort((second, first)))


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
