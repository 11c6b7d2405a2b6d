import random

import pytest
import xxhash

from jamcast.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links
from jamcast.operators.components import connected_components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\v", " ").replace("\f", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of four bits or fewer, by comparing every pair."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if bin(prints[a] ^ prints[b]).count("1") <= 4:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in prints}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (5, "Één twee drie"), (6, "a b c d"), (7, "x y")]
    for group in range(12):
        base = rng.choices(words, k=rng.randint(30, 400))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_fingerprint_is_the_bit_majority(texts):
    assert [fingerprint(t or "") for _, t in texts] == [plain_fingerprint(t or "") for _, t in texts]


def test_groups_equal_all_pairs(spark, texts):
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, component_id string")
    found = {r["doc_id"]: r for r in near_duplicates(documents).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t in texts}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = plain_components(prints)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_one_row_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog near the old stone bridge in the north"
    rows = [(3, text, 1), (3, text, 2), (None, text, 3), (4, text, 4), (None, "some other words", 5), (None, "some other words", 6), (4, "a text of its own", 7),
            (0, "yet another text", 8), (None, "yet another text", 9), (8, None, 10), (9, "", 11)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, digest int"))
    assert kept.columns == ["doc_id", "text", "digest"]
    found = sorted(tuple(r)[:2] for r in kept.collect() if r["doc_id"] is not None)
    assert found == [(0, "yet another text"), (3, text), (4, "a text of its own"), (8, None)]
    assert [r["text"] for r in kept.collect() if r["doc_id"] is None] == ["some other words"]


def test_links_are_all_pairs_within_four_bits(spark):
    rng = random.Random(8)
    prints = {0, (1 << 64) - 1}
    for base in [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(150))]:
        for flips in range(1, 7):
            prints.add(base ^ sum(1 << bit for bit in rng.sample(range(64), flips)))
        prints.add(base)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    none = spark.createDataFrame([], "node long, component long")
    found = near_links(spark.createDataFrame([(p,) for p in signed], "print long"), none)
    close = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert {tuple(sorted(row)) for row in found.collect()} == close


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (200, 201), (201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)} | {200: 200, 201: 200}
