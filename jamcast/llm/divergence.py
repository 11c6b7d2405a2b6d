"""Audit how far the sources of a language differ in their words.

Terms are counted in NumPy, slice by slice, in buckets of equal length.  A short term is
packed into one or two 64-bit words and sorted by radix, 16 bits at a time, so a bucket
needs only as many passes as its terms are long; equal terms are then runs of equal words.
Longer terms are sorted by their bytes, in buckets of doubling width.  Spark adds the runs
up, and everything after that works on counts.

Sources are compared in blocks of terms and tiles of sources, so neither a language with a
large vocabulary nor one with very many sources has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.llm.words import map_texts, split, text_bytes
from jamcast.session import run_folder

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are whole numbers of this part.
SCALE = 1_000_000_000
PACKED_BYTES = 16
BLOCK_TERMS = 4096
TILE_SOURCES = 64
# Larger slices repeat fewer terms.
SLICE_BYTES = 8 << 20
# Everything in ASCII but letters; other scripts count as letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def radix_order(keys: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Stable order by several unsigned keys, the most significant first.

    Each key comes with the number of its leading 16-bit digits that may differ; NumPy
    sorts such digits by radix.
    """
    order = np.arange(len(keys[0][0]))
    for key, digits in reversed(keys):
        width = 8 * key.itemsize
        for digit in reversed(range(digits)):
            part = (key[order] >> key.dtype.type(width - 16 * (digit + 1))).astype(np.uint16)
            order = order[np.argsort(part, kind="stable")]
    return order


def packed_terms(data: np.ndarray, start: np.ndarray, length: np.ndarray, words: int) -> list[np.ndarray]:
    """Each term's bytes as big-endian 64-bit words, filled up with zeros."""
    padded = np.append(data, np.zeros(8 * words, np.uint8))
    loads = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    out = []
    for i in range(words):
        excess = np.clip(8 * (8 * (i + 1) - length), 0, 63).astype(np.uint64)
        out.append(loads[start + 8 * i].astype(np.uint64) >> excess << excess)
    return out


def term_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, group: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of equal terms in a group: a token of each run, its occurrences and its documents.

    Tokens come in order of documents, and a document belongs to one group.
    """
    length, found = end - start, []
    group = group.astype(np.uint32)
    group_digits = 2 if len(group) and group.max() >= 1 << 16 else 1
    widths = np.where(length <= PACKED_BYTES, -(-length // 2) * 2, 1 << np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64))
    for width in np.unique(widths):
        token = np.flatnonzero(widths == width)
        if width <= PACKED_BYTES:
            terms = packed_terms(data, start[token], length[token], 1 if width <= 8 else 2)
            digits = [min(4, int(width) // 2 - 4 * i) for i in range(len(terms))]
            shifted = group[token] << np.uint32(16) if group_digits == 1 else group[token]
            order = radix_order([(shifted, group_digits), *zip(terms, digits, strict=True)])
        else:
            padded = np.append(data, np.zeros(width, np.uint8))
            matrix = np.lib.stride_tricks.sliding_window_view(padded, int(width))[start[token]]
            matrix[np.arange(width) >= length[token, None]] = 0
            terms = [matrix.view(f"S{width}").ravel()]
            order = np.lexsort((terms[0], group[token]))
        token = token[order]
        new = np.ones(len(token), bool)
        new[1:] = group[token[1:]] != group[token[:-1]]
        for term in terms:
            sorted_term = term[order]
            new[1:] |= sorted_term[1:] != sorted_term[:-1]
        first = np.flatnonzero(new)
        new[1:] |= document[token[1:]] != document[token[:-1]]
        found.append((token[first], np.diff(np.append(first, len(token))), np.add.reduceat(new, first, dtype=np.int64)))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.empty(0, np.int64),) * 3


def count_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term, occurrences and documents; a term may have several rows.

    documents: lang, source, text, none null.  Terms are runs of ASCII letters and of
    characters beyond ASCII; only A-Z is lower-cased.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        data = data + np.where((data >= 0x41) & (data <= 0x5A), np.uint8(0x20), np.uint8(0))
        tokens = split(data, offsets, NOT_LETTER)
        groups: dict[tuple[str, str], int] = {}
        pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        group = np.array([groups.setdefault(pair, len(groups)) for pair in pairs], np.int64)
        document = tokens.owner
        token, occurrences, seen = term_runs(data, tokens.starts, tokens.ends, group[document], document)
        length = tokens.ends[token] - tokens.starts[token]
        ends = np.cumsum(length)
        text = data[np.arange(length.sum()) + np.repeat(tokens.starts[token] - ends + length, length)]
        terms = pa.Array.from_buffers(pa.large_string(), len(token), [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(text)]).cast(pa.string())
        names = [pa.array(part, pa.string()).take(pa.array(group[document[token]])) for part in zip(*groups, strict=True)]
        return pa.RecordBatch.from_arrays([*names, terms, pa.array(occurrences), pa.array(seen)], ["lang", "source", "term", "occurrences", "documents"])

    return map_texts(documents.select("lang", "source", "text"), count, "lang string, source string, term string, occurrences long, documents long", limit=SLICE_BYTES)


def share(count: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), exact at any size; 1 without terms."""
    part = F.expr(f"((CAST({count} AS DECIMAL(20,0)) + 2) * {SCALE}) div (CAST({total} AS DECIMAL(20,0)) + 2 * {terms})")
    return F.when(F.col(terms) > 0, 1 + part).otherwise(1)


def compare_sources(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, source, item and value: how far each source is from every other of its language.

    counts: lang, source, term, share.  sources: lang, source, place (from 0 in a language),
    absent (the share of a term that the source lacks), terms (of the language).
    """
    tiles = sources.groupBy("lang").agg(F.floor(F.max("place") / TILE_SOURCES).alias("last_tile"))
    placed = sources.join(tiles, "lang").withColumn("tile", F.floor(F.col("place") / TILE_SOURCES))
    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    other = F.explode(F.sequence(F.lit(0), "last_tile")).alias("other")
    spread = placed.select("lang", "source", "place", "absent", "terms", "tile", other, blocks.alias("blocks"))
    key = ["lang", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")]
    heads = spread.select(*key, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "place", "terms",
                          F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"))
    cells = counts.join(spread, ["lang", "source"]).select(
        *key, F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "place", "terms", "term", "share")

    def compare(table: pa.Table) -> pa.Table:
        head = table.filter(pc.is_null(table["term"])).sort_by("place")
        cell = table.filter(pc.is_valid(table["term"]))
        term = pc.dictionary_encode(cell["term"].combine_chunks())
        places, tile = head["place"].to_numpy(), head["place"].to_numpy() // TILE_SOURCES
        absent = head["share"].to_numpy()
        shares = np.repeat(absent[:, None], len(term.dictionary) + 1, axis=1)
        shares[np.searchsorted(places, cell["place"].to_numpy()), term.indices.to_numpy()] = cell["share"].to_numpy()
        # The last column is a term that neither source has.  It stands for all of them: once
        # for every term of the language, less the terms of this block that are counted.
        weight = np.ones(shares.shape[1], np.int64)
        weight[-1] = (head["terms"][0].as_py() if head["block"][0].as_py() == 0 else 0) - len(term.dictionary)
        low, high = head["low"][0].as_py(), head["high"][0].as_py()
        pairs = [(a, b) for a in range(len(places)) for b in range(a + 1, len(places)) if (tile[a], tile[b]) == (low, high)]
        values = [int((((shares[a] - shares[b]) ** 2 // (shares[a] + shares[b])) * weight).sum()) for a, b in pairs]
        names, first, second = head["source"].combine_chunks(), *(pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1))
        lang = pa.array([head["lang"][0].as_py()] * 2 * len(pairs), pa.string())
        return pa.table([lang, pa.concat_arrays([names.take(first), names.take(second)]), pa.concat_arrays([names.take(second), names.take(first)]),
                         pa.array(values * 2, pa.int64())], ["lang", "source", "item", "value"])

    parts = cells.unionByName(heads).groupBy("lang", "low", "high", "block").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    documents: lang, source, text; null counts as ''.  A language keeps the terms of at
    least `least_documents` of its documents.  A term's share in a source is smoothed by two
    occurrences and scaled to whole numbers; two shares p and q differ by
    floor((p - q)^2 / (p + q)).

    Returns lang, source, part, item, value and rank.  Part 'pair' has every other source of
    the language, with the difference summed over all kept terms.  Part 'term' has the `top`
    terms that are more frequent in the source than in its language.  Sources without terms
    take part too.  Rank 1 has the greatest value, ties go by item.
    """
    spark = documents.sparkSession
    known = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = count_terms(known).groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    everywhere = Window.partitionBy("lang", "term")
    kept = counts.withColumns({"in_documents": F.sum("documents").over(everywhere), "in_lang": F.sum("occurrences").over(everywhere)})
    folder = run_folder(spark, "source-terms")
    kept.filter(F.col("in_documents") >= least_documents).select("lang", "source", "term", "occurrences", "in_lang").write.parquet(f"{folder}/counts")
    kept = spark.read.parquet(f"{folder}/counts")

    totals = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    langs = kept.groupBy("lang").agg(F.sum("occurrences").alias("lang_total"), F.count_distinct("term").alias("terms"))
    groups = known.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "lang_total", "terms"]).withColumns({
        "place": F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1,
        "absent": share("0", "total", "terms")})
    # Stored, so that Spark knows how small this table is when it joins the terms with it.
    groups.write.parquet(f"{folder}/sources")
    groups = spark.read.parquet(f"{folder}/sources")

    shares = kept.join(groups.select("lang", "source", "total", "lang_total", "terms"), ["lang", "source"]).select(
        "lang", "source", "term", share("occurrences", "total", "terms").alias("share"), share("in_lang", "lang_total", "terms").alias("lang_share"))
    pairs = compare_sources(shares.drop("lang_share"), groups)
    difference = F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)")
    marks = shares.filter("share > lang_share").select("lang", "source", F.col("term").alias("item"), difference.alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [frame.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
              for part, frame in (("pair", pairs), ("term", marks))]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top))
