"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jamcast.llm.words import LINE_BREAK, WHITE_SPACE, map_texts, mix, per_document, split, text_bytes, windows

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5  # share of words in repeated three-word windows
# The largest allowed share of characters inside repeated n-grams, by length, and in repeated lines.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20


def repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values of several texts: which occur twice or more in their text, and which occurred before."""
    key = mix(owner.astype(np.uint64) + np.uint64(1)) ^ hashes
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, any_ = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def covered(start: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n words lie in one of the windows."""
    edge = np.bincount(start, minlength=n + 1)[:n + 1] - np.bincount(start + length, minlength=n + 1)[:n + 1]
    return np.cumsum(edge[:n]) > 0


def repetition_rules(documents: DataFrame) -> DataFrame:
    """Repetition measures and the verdict for every document.

    Words are runs of characters other than ASCII white space.  Returns doc_id, n_words,
    word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that equal
    an earlier line), n_repeat_words (words in three-word windows that occur twice or more),
    base_failed, the share of word characters in repeated n-grams per length (ngram_shares)
    and in repeated lines (line_share), and kept.  A null or empty text has no words and fails.
    """

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        words = split(data, offsets)
        n, count, owner = len(words.starts), np.diff(words.bounds), words.owner
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        size = letters[words.ends] - letters[words.starts]
        chars = per_document(size, words.bounds)
        hashes = words.hashes()

        def repeated_words(length: int) -> np.ndarray:
            start, window = windows(hashes, words.bounds, length)
            return covered(start[repeats(window, owner[start])[0]], length, n)

        lines = split(data, offsets, LINE_BREAK)
        filled = np.concatenate([[0], np.cumsum(~WHITE_SPACE[data])])
        with_word = filled[lines.ends] > filled[lines.starts]
        earlier = repeats(lines.hashes(), lines.owner)[1] & with_word
        word_letters = np.concatenate([[0], np.cumsum(((data & 0xC0) != 0x80) & ~WHITE_SPACE[data])])
        line_chars = np.where(earlier, word_letters[lines.ends] - word_letters[lines.starts], 0)
        triples = per_document(repeated_words(3), words.bounds)
        failed = (count < MIN_WORDS) | (triples > MAX_REPEATED_WORDS * count)
        total = np.maximum(chars, 1)
        shares = np.column_stack([per_document(np.where(repeated_words(k), size, 0), words.bounds) / total for k in NGRAM_LIMITS])
        line_share = per_document(line_chars, lines.bounds) / total
        kept = ~failed & (shares <= np.array(list(NGRAM_LIMITS.values()))).all(axis=1) & (line_share <= LINE_LIMIT)
        columns = {
            "doc_id": batch.column("doc_id").cast(pa.int64()), "n_words": count, "word_chars": chars,
            "n_symbols": per_document(SYMBOLS[data], offsets), "n_dup_lines": per_document(earlier, lines.bounds),
            "n_repeat_words": triples, "base_failed": failed, "ngram_shares": list(shares), "line_share": line_share, "kept": kept,
        }
        return pa.RecordBatch.from_pydict(columns)

    return map_texts(documents.select("doc_id", "text"), measure,
                     "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "base_failed boolean, ngram_shares array<double>, line_share double, kept boolean")
