"""Align the tokens of two tokenizers on the same texts, and count which tokens meet.

Tokens are byte ranges.  All ranges of both tokenizers are sorted by start, and a running
maximum of their ends shows where a range starts at or behind everything before it: there
both tokenizers have a boundary, and a new group begins.  Inside a group, every token of
the first tokenizer is expanded to the tokens of the second that it overlaps.

Of two tokens that end together, the shorter is a suffix of the longer.  So the number of
different linked pairs is bounded by the two vocabularies, whatever the corpus holds: no
token has more suffixes than bytes.  The table of pair counts is therefore small enough
to be sent to every worker.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.llm.words import map_texts
from jamcast.session import run_folder

# Bytes of text spans whose tokens a worker remembers; beyond that it starts afresh.
REMEMBERED_BYTES = 160 << 20
# White_Space characters of Unicode.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A span starts with the space or line feed behind a visible character.
_SPANS = re.compile(f"(?<=[^{_WHITE}])(?=[ \n])")
# How byte-level vocabularies cut a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_bpe(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """A function that encodes texts, special tokens as plain text, and the bytes of every id.

    In a byte-level vocabulary whose ids rise with the order of merges, the entries alone
    say how to merge, and tiktoken does it several times faster than the file's own library.
    """
    import tiktoken
    from tokenizers import Tokenizer

    # Printable Latin-1 characters stand for their own byte, the next ones for the others.
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in kept]
    byte_of = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(others)}
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(byte_of[c] for c in entry): i for entry, i in vocabulary.items() if entry not in special}
    entries = [b""] * tokenizer.get_vocab_size()
    for entry, i in ranks.items():
        entries[i] = entry
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if [vocabulary[m] for m in merged] == list(range(256, 256 + len(merged))):
        fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: list(map(fast.encode_ordinary, texts)), entries
    return lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], entries


class TokenizerPair:
    """Ids of " " + text by a byte-level BPE (first) and by a sentencepiece model (second).

    Neither tokenizer has a token that reaches from a visible character over the space or
    line feed behind it, so a text's tokens are those of its spans, and spans repeat.  The
    second vocabulary is checked for this when it is loaded; otherwise texts are one span.
    """

    def __init__(self, first_file: str, second_file: str):
        from sentencepiece import SentencePieceProcessor

        self.first, entries = byte_level_bpe(first_file)
        self.second = SentencePieceProcessor(model_file=second_file)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes = entries, [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = tuple(np.array([len(b) for b in table]) for table in self.bytes)
        self.by_span = not any(re.search(r"[^▁\n][▁\n]", p) for p in pieces)
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.unclean: set[str] = set()
        self.size = 0
        # Every id with each separator that may follow it in a list of groups.
        self.labels = [f"{i}{separator}" for i in range(max(map(len, self.bytes))) for separator in ",|;"]

    def _learn(self, spans: list[str]) -> None:
        if self.size > REMEMBERED_BYTES:
            for table in (*self.known, self.unclean):
                table.clear()
            self.size = 0
        new = list(set(spans).difference(self.known[0]))
        text = "".join(new)
        self.size += 4 * len(text) + 200 * len(new)
        # The second tokenizer puts a space before a text; a letter in front takes it away again.
        both = self.first(new), [ids[1:] for ids in self.second.encode([f"a{span}" for span in new], num_threads=1)]
        for table, found in zip(self.known, both, strict=True):
            table.update(zip(new, [array("i", ids).tobytes() for ids in found], strict=True))
        if any(b"".join(map(table.__getitem__, chain.from_iterable(found))) != text.encode() for table, found in zip(self.bytes, both, strict=True)):
            self.unclean.update(span for span, *ids in zip(new, *both, strict=True) if any(
                b"".join(map(table.__getitem__, i)) != span.encode() for table, i in zip(self.bytes, ids, strict=True)))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both lists of ids, or None where the tokens of either don't spell the text."""
        spans = _SPANS.split(f" {text}") if self.by_span else [f" {text}"]
        try:
            first = b"".join(map(self.known[0].__getitem__, spans))
        except KeyError:
            self._learn(spans)
            first = b"".join(map(self.known[0].__getitem__, spans))
        if self.unclean and not self.unclean.isdisjoint(spans):
            return None
        second = b"".join(map(self.known[1].__getitem__, spans))
        return np.frombuffer(first, np.int32), np.frombuffer(second, np.int32)


_loaded: dict[tuple[str, str], TokenizerPair] = {}


def tokenizer_pair(first_file: str, second_file: str) -> TokenizerPair:
    """The worker's tokenizers for two files, loaded once per process."""
    key = first_file, second_file
    if key not in _loaded:
        _loaded[key] = TokenizerPair(*key)
    return _loaded[key]


@dataclass
class Alignment:
    """Groups of tokens between common boundaries, and the pairs of tokens that overlap."""

    first_group: np.ndarray  # the group of each token
    second_group: np.ndarray
    first: np.ndarray  # places of the overlapping tokens
    second: np.ndarray
    end_together: np.ndarray


def align_ranges(first_start: np.ndarray, first_end: np.ndarray, second_start: np.ndarray, second_end: np.ndarray) -> Alignment:
    """Coalesce two lists of ranges, each in order and without overlaps of its own."""
    start, end = np.concatenate([first_start, second_start]), np.concatenate([first_end, second_end])
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    group = np.zeros(len(start), np.int64)
    group[order[1:]] = np.cumsum(start[order[1:]] >= reached[:-1])
    low = np.searchsorted(second_end, first_start, "right")
    n = np.maximum(np.searchsorted(second_start, first_end, "left") - low, 0)
    first = np.repeat(np.arange(len(n)), n)
    second = np.arange(len(first)) + np.repeat(low - np.cumsum(n) + n, n)
    return Alignment(group[:len(first_start)], group[len(first_start):], first, second, first_end[first] == second_end[second])


def _spelled(ids: tuple[np.ndarray, np.ndarray], aligned: Alignment, groups: np.ndarray, labels: list[str]) -> str:
    """Groups as `a1,a2|b1;a3|b2,b3`, with one separator too many at the end.

    groups holds the number of tokens of each tokenizer in each group; labels every id
    with a comma, a bar and a semicolon behind it.
    """
    before = np.cumsum(groups, axis=1) - groups
    out = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for side, group in enumerate((aligned.first_group, aligned.second_group)):
        last = np.append(group[1:] != group[:-1], True)
        place = np.arange(len(group)) + (before[1][group] if side == 0 else before[0][group] + groups[0][group])
        out[place] = 3 * ids[side].astype(np.int64) + np.where(last, 1 + side, 0)
    return "".join(map(labels.__getitem__, out.tolist()))


ALIGNED = ("doc_id long, n_first long, n_second long, n_groups long, n_links long, groups string, "
           "link_first array<int>, link_second array<int>, link_times array<int>")


def align_documents(documents: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Tokens of both tokenizers on every text (doc_id, text), cut into groups at common boundaries.

    groups lists the ids of each group, `a1,a2|b1;a3|b2,b3`.  A link is a pair of tokens that
    overlap and end together; link_first, link_second and link_times hold a document's
    different pairs and how often each occurs.  A null or empty text, or one that either
    tokenizer can't spell byte for byte, has no tokens, no groups and no links.
    """

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        pair = tokenizer_pair(first_file, second_file)
        rows, links = [], []
        for text in batch.column("text").to_pylist():
            ids = pair.encode(text) if text else None
            if ids is None:
                rows.append((0, 0, 0, 0, ""))
                links.append(np.empty((3, 0), np.int32))
                continue
            ends = [np.cumsum(lengths[i]) for lengths, i in zip(pair.lengths, ids, strict=True)]
            starts = [e - lengths[i] for e, lengths, i in zip(ends, pair.lengths, ids, strict=True)]
            aligned = align_ranges(starts[0], ends[0], starts[1], ends[1])
            n = int(aligned.first_group[-1]) + 1
            groups = np.stack([np.bincount(g, minlength=n) for g in (aligned.first_group, aligned.second_group)])
            linked = [i[place[aligned.end_together]].astype(np.int64) for i, place in zip(ids, (aligned.first, aligned.second), strict=True)]
            codes, times = np.unique(linked[0] << 32 | linked[1], return_counts=True)
            rows.append((len(ids[0]), len(ids[1]), n, len(linked[0]), _spelled(ids, aligned, groups, pair.labels)[:-1]))
            links.append(np.stack([codes >> 32, codes & 0xFFFFFFFF, times]).astype(np.int32))
        offsets = pa.array(np.cumsum([0, *(x.shape[1] for x in links)]), pa.int32())
        pairs = np.concatenate([np.empty((3, 0), np.int32), *links], axis=1)
        *numbers, groups = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in numbers), pa.array(groups, pa.string()),
             *(pa.ListArray.from_arrays(offsets, pa.array(p)) for p in pairs)],
            ["doc_id", "n_first", "n_second", "n_groups", "n_links", "groups", "link_first", "link_second", "link_times"])

    return map_texts(documents.select("doc_id", "text"), align, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: first, second, times."""
    zipped = F.arrays_zip("link_first", "link_second", "link_times")
    return aligned.select(F.inline(zipped)).groupBy(F.col("link_first").alias("first"), F.col("link_second").alias("second")).agg(
        F.sum("link_times").alias("times"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document, how usual its links are.

    Adds count_sum, the counts of its links added up, and n_best, its links whose count is
    the highest of all pairs with the same second id.  counts is bounded by the two
    vocabularies (see above), so every worker gets it.
    """
    table = counts.toPandas()
    codes = (table["first"].to_numpy(np.int64) << 32) | table["second"].to_numpy(np.int64)
    order = np.argsort(codes)
    times = table["times"].to_numpy(np.int64)
    highest = np.zeros(int(table["second"].max() or 0) + 1 if len(table) else 1, np.int64)
    np.maximum.at(highest, table["second"].to_numpy(np.int64), times)
    best = times == highest[table["second"].to_numpy(np.int64)]
    shared = aligned.sparkSession.sparkContext.broadcast((codes[order], times[order], best[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, times, best = shared.value
        for batch in batches:
            first, second, n = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("link_first", "link_second", "link_times"))
            place = np.searchsorted(codes, first << 32 | second)
            row = batch.column("link_first").value_parent_indices().to_numpy(zero_copy_only=False)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row, best[place] * n)
            np.add.at(sums[1], row, times[place] * n)
            names = [c for c in batch.schema.names if not c.startswith("link_")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sums[0]), pa.array(sums[1])], [*names, "n_best", "count_sum"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if not f.name.startswith("link_"))
    return aligned.mapInArrow(score, f"{kept}, n_best long, count_sum long")


def stored_alignment(aligned: DataFrame) -> DataFrame:
    """The alignment written to a table in the shared folder, so that texts are tokenized once."""
    path = run_folder(aligned.sparkSession, "token-alignment")
    aligned.write.parquet(path)
    return aligned.sparkSession.read.parquet(path)
