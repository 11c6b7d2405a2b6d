"""Remove passages that an earlier document already has.

Every window of a fixed number of words has a Rabin-Karp hash; Spark finds the smallest
doc_id in which each hash starts, and a document loses the windows that a smaller doc_id
has too, merged into maximal intervals.

Most windows occur once, and shipping them all would cost several times the input.  So
each window is first represented by its anchor, the smallest hash among its short word
runs.  Equal windows have equal anchors, and neighbouring windows mostly share theirs:
one anchor stands for some twenty windows.  Windows whose anchor no other document has are
unique and need no count; the others are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.llm.words import map_texts, slices, split, text_bytes, windows
from jamcast.session import settled

WINDOW_WORDS = 50
ANCHOR_WORDS = 8


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` values, by doubling the run length."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def window_hashes(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window: row, first word in its text, hash and anchor."""
    data, offsets = text_bytes(column)
    tokens = split(data, offsets)
    hashes = tokens.hashes()
    start, window = tokens.windows(hashes, length)
    if not len(start):
        return start, start, window.astype(np.int64), window.astype(np.int64)
    run = min(ANCHOR_WORDS, length)
    _, runs = windows(hashes, np.array([0, len(hashes)]), run)
    anchors = sliding_min(runs, length - run + 1)[start]
    row = tokens.owner[start]
    return row, start - tokens.bounds[row], window.view(np.int64), anchors.view(np.int64)


def _lists(row: np.ndarray, values: np.ndarray, rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), pa.array(values))


def document_anchors(texts: DataFrame, length: int) -> DataFrame:
    """doc_id and the anchors of its windows; documents without a window are left out."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, _, _, anchor = window_hashes(batch.column("text"), length)
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])
        out = pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(row[new], anchor[new], batch.num_rows)], ["doc_id", "anchors"])
        return out.filter(pa.array(np.bincount(row, minlength=batch.num_rows) > 0))

    return map_texts(texts, run, "doc_id long, anchors array<long>")


def shared_windows(texts: DataFrame, length: int) -> DataFrame:
    """Windows that another document may have: window, doc_id, start, end, repeated.

    texts: doc_id, text and anchors, the document's shared anchors or null.  Of equal
    windows in a slice of documents only that of the smallest doc_id must be compared with
    the rest of the corpus.  The others are repeats already; they come out as merged word
    intervals, with the doc_id in place of a hash.  So a passage that a third of all
    documents share adds one row per slice.
    """

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, start, window, anchor = window_hashes(batch.column("text"), length)
        hit = np.isin(anchor, np.unique(batch.column("anchors").flatten().to_numpy(zero_copy_only=False)))
        doc = batch.column("doc_id").to_numpy(zero_copy_only=False)[row[hit]]
        start, window = start[hit].astype(np.int64), window[hit]
        order = np.lexsort((start, doc, window))
        doc, start, window = doc[order], start[order], window[order]
        first = np.ones(len(window), bool)
        first[1:] = window[1:] != window[:-1]
        repeat = doc > doc[first][np.cumsum(first) - 1] if len(doc) else np.zeros(0, bool)
        known_doc, known_start, known_end = merged(doc[repeat], start[repeat], length)
        new = ~repeat
        columns = [(window[new], known_doc), (doc[new], known_doc), (start[new], known_start), (start[new] + length, known_end),
                   (np.zeros(new.sum(), bool), np.ones(len(known_doc), bool))]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["window", "doc_id", "start", "end", "repeated"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            candidates = whole.filter(whole.column("anchors").is_valid())
            for batch in slices(candidates, "text"):
                yield compare(batch)

    return texts.mapInArrow(run, "window long, doc_id long, start long, end long, repeated boolean")


def merged(doc: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching windows of each document as maximal intervals."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + length)
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1 if len(doc) else np.empty(0, np.int64)
    return doc[new], start[new], start[last] + length


def remaining_text(text: str, removed: list[tuple[int, int]]) -> tuple[int, int, list[tuple[int, int]], str]:
    """Word count, removed words, maximal removed intervals and the other words."""
    words = text.encode().split()
    intervals: list[tuple[int, int]] = []
    for start, end in sorted(removed):
        if intervals and start <= intervals[-1][1]:
            intervals[-1] = intervals[-1][0], max(end, intervals[-1][1])
        else:
            intervals.append((start, end))
    kept, at = [], 0
    for start, end in intervals:
        kept += words[at:start]
        at = end
    kept += words[at:]
    return len(words), len(words) - len(kept), intervals, b" ".join(kept).decode()


def remove_repeats(documents: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Per document what is left after removing repeated windows.

    Returns doc_id, n_words, n_removed, removed (maximal [start, end) word intervals) and
    kept_text, the other words joined by one space.  Words are runs of characters other
    than ASCII white space, unchanged.  Windows are judged on the input.  A null text has no
    words; texts shorter than a window keep everything; a document never repeats itself, so
    rows with one doc_id are one document; a null doc_id is neither earlier nor later.
    """
    texts = documents.select("doc_id", "text")
    anchors = settled(document_anchors(texts, length))
    single = anchors.filter("doc_id IS NOT NULL").select("doc_id", F.explode("anchors").alias("anchor"))
    repeated = single.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low != high").select("anchor")
    shared = single.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    # Both joins below need the texts by doc_id, and Spark shuffles them once for the two.
    found = shared_windows(texts.join(shared, "doc_id", "left").select("doc_id", "text", "anchors"), length)
    first = F.min("doc_id").over(Window.partitionBy("window", "repeated"))
    late = found.withColumn("first", first).filter(F.col("repeated") | (F.col("first") < F.col("doc_id")))
    removed = late.groupBy("doc_id").agg(F.collect_list(F.shiftleft("start", 32) + F.col("end")).alias("removed"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, packed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist(), strict=True):
            rows.append(remaining_text(text or "", [(x >> 32, x & 0xFFFFFFFF) for x in packed or ()]))
        words, gone, intervals, kept = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(gone, pa.int64()),
             pa.array([[list(i) for i in x] for x in intervals], pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "removed", "kept_text"])

    return map_texts(texts.join(removed, "doc_id", "left").select("doc_id", "text", "removed"), cut,
                     "doc_id long, n_words long, n_removed long, removed array<array<long>>, kept_text string")
