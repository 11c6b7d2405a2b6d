"""Aligned tokens against both tokenizers run on whole texts, and counted with plain loops."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jamcast.llm import alignment

PIECES = ["The", " cat", " ", "  ", "\n", "\r\n", "\t", "　", "\xa0", "é", "(", ");", "1", " 23", "'s", "<|endoftext|>", "<s>", "\x00", "\x1c",
          "中文", "<0x0A>", "﻿", " unbelievable", "tokenization"]


def texts() -> list[str | None]:
    rng = random.Random(3)
    made = ["".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(150)]
    return [None, "", " ", "\n", "a", "▁x", "word " * 3000, "中" * 2000, *made, *made[:5]]


def expected(rows: list[str | None], files: tuple[str, str]) -> list[tuple]:
    """Both tokenizers on whole texts, boundaries compared as sets."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    pair = alignment.tokenizer_pair(*files)
    counts, docs = Counter(), []
    for text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [[table[i] for i in ids] for table, ids in zip(pair.bytes, (a, b), strict=True)]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
            docs.append(([], [], []))
            continue
        ends = []
        for parts in spelled:
            at, out = 0, []
            for part in parts:
                at += len(part)
                out.append(at)
            ends.append(out)
        groups, places, done = [], [dict(zip(e, range(len(e)), strict=True)) for e in ends], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            here = places[0][end] + 1, places[1][end] + 1
            groups.append((a[done[0]:here[0]], b[done[1]:here[1]]))
            done = here
        docs.append((a, b, groups))
        counts.update((g[0][-1], g[1][-1]) for g in groups)
    best = {}
    for (_, second_id), n in counts.items():
        best[second_id] = max(best.get(second_id, 0), n)
    out = []
    for a, b, groups in docs:
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((len(a), len(b), len(groups), len(links), hashlib.sha256(text.encode()).hexdigest(),
                    sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)))
    return out


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_alignment_equals_whole_texts(spark, files):
    rows = texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, groups string").repartition(4)
    stored = alignment.stored_alignment(alignment.align_documents(frame, *files))
    found = alignment.score_links(stored, alignment.link_counts(stored)).withColumn("sha", F.sha2("groups", 256)).collect()
    assert [tuple(r[c] for c in ("n_first", "n_second", "n_groups", "n_links", "sha", "n_best", "count_sum"))
            for r in sorted(found, key=lambda r: r["doc_id"])] == expected(rows, files)


def test_ranges_expand_to_everything_they_overlap():
    a, b = [(0, 2), (2, 5), (5, 6), (6, 9)], [(0, 3), (3, 5), (5, 7), (7, 9)]
    found = alignment.align_ranges(*(alignment.np.array(c) for c in (*zip(*a, strict=True), *zip(*b, strict=True))))
    pairs = [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x[0] < y[1] and y[0] < x[1]]
    assert list(zip(found.first.tolist(), found.second.tolist(), strict=True)) == pairs
    assert found.end_together.tolist() == [a[i][1] == b[j][1] for i, j in pairs]
    assert (found.first_group.tolist(), found.second_group.tolist()) == ([0, 0, 1, 1], [0, 0, 1, 1])


def test_no_documents(spark, files):
    empty = alignment.stored_alignment(alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *files))
    assert alignment.score_links(empty, alignment.link_counts(empty)).collect() == []
