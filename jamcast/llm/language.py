"""Identify the language of whole texts with one Bloom filter for all languages.

Each slot of the filter is a bit mask with one bit per language (a bit-sliced filter), so
looking up an n-gram returns every language that uses it.  A text's n-grams are counted
per language; each language's known rate of false positives is taken off the counts, and
the largest remaining share decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.llm.words import NOT_ALPHANUMERIC, lower, map_texts, mix, per_document, text_bytes

UNKNOWN = "und"
# Bounds of the fitted model: documents read per language, and the least share of a
# language's n-grams that one needs to count as its own (so at most 1 / share n-grams).
SAMPLE_DOCUMENTS = 4000
LEAST_SHARE = 1 / 20_000
GRAM_BYTES = 4
SLOTS = 1 << 19
PROBES = 3


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four bytes of each lower-cased text as one integer, and each text's range of them.

    Digits and punctuation count as spaces.
    """
    data = lower(data)
    data[NOT_ALPHANUMERIC[data] | ((data >= 0x30) & (data <= 0x39))] = 0x20
    size = max(0, len(data) - GRAM_BYTES + 1)
    out = np.zeros(size, np.uint32)
    for i in range(GRAM_BYTES):
        out |= data[i:i + size].astype(np.uint32) << np.uint32(8 * i)
    inside = np.ones(size, bool)
    for i in range(1, GRAM_BYTES):
        at = offsets[1:-1] - i
        inside[at[(at >= 0) & (at < size)]] = False
    kept = np.flatnonzero(inside & (out != 0x20202020))
    return out[kept], np.searchsorted(kept, offsets)


def slots(gram: np.ndarray) -> list[np.ndarray]:
    """The filter's slots for each n-gram, all taken from one 64-bit hash."""
    h = mix(gram.astype(np.uint64) + np.uint64(1))
    width = SLOTS.bit_length() - 1
    return [((h >> np.uint64(width * i)) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(PROBES)]


@dataclass
class LanguageFilter:
    languages: list[str]
    masks: np.ndarray  # planes of 64 languages x slots
    false_rate: np.ndarray

    @staticmethod
    def build(languages: list[str], gram: np.ndarray, language: np.ndarray) -> LanguageFilter:
        masks = np.zeros((max(1, -(-len(languages) // 64)), SLOTS), np.uint64)
        filled = np.zeros(len(languages))
        for i in range(len(languages)):
            at = np.unique(np.concatenate(slots(gram[language == i])))
            masks[i // 64, at] |= np.uint64(1 << (i % 64))
            filled[i] = len(at) / SLOTS
        return LanguageFilter(languages, masks, filled ** PROBES)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language, the share of n-grams in use there, without false positives."""
        gram, bounds = grams(data, offsets)
        total, places = np.maximum(1, np.diff(bounds)), slots(gram)
        out = np.zeros((len(total), len(self.languages)))
        for plane, masks in enumerate(self.masks):
            found = masks[places[0]] & masks[places[1]] & masks[places[2]]
            for i in range(64 * plane, min(64 * plane + 64, len(self.languages))):
                hits = per_document((found >> np.uint64(i % 64)) & np.uint64(1), bounds) / total
                out[:, i] = np.clip((hits - self.false_rate[i]) / (1 - self.false_rate[i]), 0, 1)
        return out


def fit_language_filter(labelled: DataFrame) -> LanguageFilter:
    """Learn each language's common n-grams from a sample of bounded size.

    labelled: doc_id, text, lang.  Rows with a null lang or text are ignored; without any
    row the filter knows no language.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    count = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(count, key=lambda lang: (-count[lang], lang))
    if not languages:
        return LanguageFilter([], np.zeros((1, SLOTS), np.uint64), np.zeros(0))
    limit = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, SAMPLE_DOCUMENTS / count[lang]))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / float(1 << 20)
    number = {lang: i for i, lang in enumerate(languages)}

    def tally(batch: pa.RecordBatch) -> pa.RecordBatch:
        gram, bounds = grams(*text_bytes(batch.column("text")))
        language = np.repeat([number[x] for x in batch.column("lang").to_pylist()], np.diff(bounds)).astype(np.int64)
        key, n = np.unique(language << 32 | gram.astype(np.int64), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(key >> 32), pa.array(key & 0xFFFFFFFF), pa.array(n)], ["language", "gram", "n"])

    sample = known.filter(chance < F.element_at(limit, F.col("lang")))
    tallied = map_texts(sample, tally, "language long, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    common = tallied.join(tallied.groupBy("language").agg(F.sum("n").alias("total")), "language").filter(F.col("n") >= F.col("total") * LEAST_SHARE)
    rows = common.select("language", "gram").toArrow()
    return LanguageFilter.build(languages, rows.column("gram").to_numpy().astype(np.uint32), rows.column("language").to_numpy())


def identify_language(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document from its text alone.

    A text that is null or has no letter, and any text under a model without languages, is
    und with score 0.  Ties, as of very short texts, go to the more common language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        fitted = shared.value
        letters = np.array([any(map(str.isalpha, t or "")) for t in batch.column("text").to_pylist()])
        if not fitted.languages:
            letters[:] = False
            best, score = np.zeros(len(letters), np.int64), np.zeros(len(letters))
        else:
            shares = fitted.shares(*text_bytes(batch.column("text")))
            best = shares.argmax(axis=1)
            score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12)
        names = [fitted.languages[i] if known else UNKNOWN for i, known in zip(best, letters, strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))],
            ["doc_id", "lang_pred", "score"])

    return map_texts(documents.select("doc_id", "text"), predict, "doc_id long, lang_pred string, score double")
