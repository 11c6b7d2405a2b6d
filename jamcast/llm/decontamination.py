"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed placeholders.
Windows of template terms are joined by hash between documents and benchmark.  A match
counts only if the replaced values are consistent: where the question repeats a value, the
document must repeat one too, and where it has different values, so must the document.
Windows of the plain lower-case terms are joined as well, since a copy may have lost its
capitals.  Where most terms are placeholders, as in a list of numbers, a template would fit
any such list; there one value at a time may differ.

A window must be rare enough to tell a question from ordinary text: its terms carry more
information the less often the corpus uses them.  Passages that many different questions
share, such as instructions, say nothing about a question that has windows of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.llm.words import NOT_ALPHANUMERIC, Tokens, lower, map_texts, mix, powers, split, text_bytes, windows
from jamcast.session import settled

# Shorter benchmark items are matched whole.
WINDOW_TERMS = 13
# With a larger share of placeholders, only one value of a window may differ.
MAX_PLACEHOLDERS = 0.5
# Information that a window needs to be evidence, and that of a number or a placeholder.
LEAST_BITS, NUMBER_BITS, PLACEHOLDER_BITS = 40.0, 8.0, 2.0
# A window found in a larger share of the different items is an instruction; two items may always share one.
INSTRUCTION_SHARE = 0.01
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g gram grams kg kilogram kilograms pound pounds ounce ounces "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years cent cents dollar dollars euro euros percent degree degrees"
).split()
SMALL_NUMBERS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen"
).split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = {"hundred": 100, "thousand": 1000, "million": 10 ** 6, "billion": 10 ** 9}
# A term with this share of all terms, in lower case, is a common word and no name.
COMMON_SHARE = 1e-5
# The filter of benchmark windows has a fixed size, whatever the benchmark's.
FILTER_BITS = 1 << 25

NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
NUMBER_WORDS = {**{w: n for n, w in enumerate(SMALL_NUMBERS)}, **{w: 10 * n for n, w in enumerate(TENS, 2)}, **SCALES}


def _hash_terms(words: list[str]) -> np.ndarray:
    return split(*text_bytes(pa.array(words, pa.string())), NOT_ALPHANUMERIC).hashes()


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in a sorted array, and whether it is there."""
    if not len(sorted_values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


_words = [*NUMBER_WORDS, *UNITS]
_order = np.argsort(_hash_terms(_words))
KNOWN_HASHES = _hash_terms(_words)[_order]
# The number that a known word stands for; -1 for units.
KNOWN_NUMBERS = np.array([NUMBER_WORDS.get(w, -1) for w in _words])[_order]


@dataclass
class Templates:
    """Terms of a slice of texts: value hashes, template codes, and each text's range."""

    values: np.ndarray
    codes: np.ndarray
    slot: np.ndarray
    bounds: np.ndarray
    cased: np.ndarray  # 1 for a term in lower case, -1 for a name inside a sentence, else 0


@dataclass
class CommonWords:
    """Sorted hashes of the common words and the information each carries."""

    hashes: np.ndarray
    bits: np.ndarray

    def information(self, texts: Templates) -> np.ndarray:
        """Bits of each term; a word that is not common has those of the rarest common one."""
        at, found = _find(self.hashes, texts.values)
        bits = np.full(len(at), -np.log2(COMMON_SHARE))
        bits[found] = self.bits[at[found]]
        return np.where(texts.codes == NUMBER, NUMBER_BITS, bits)


def _joined(terms: Tokens, later: np.ndarray) -> Tokens:
    """Terms whose later parts, marked in `later`, belong to the term before them."""
    kept = np.flatnonzero(~later)
    ends = terms.ends[np.append(kept[1:], len(later)) - 1] if len(kept) else terms.ends
    return Tokens(terms.data, terms.starts[kept], ends, np.searchsorted(kept, terms.bounds))


def _opening(terms: Tokens) -> np.ndarray:
    """Marks the first term of each text."""
    first = np.zeros(len(terms.starts), bool)
    first[terms.bounds[:-1][terms.bounds[:-1] < len(first)]] = True
    return first


def _numeral_terms(terms: Tokens) -> Tokens:
    """Numbers such as 1,250.75 as one term."""
    start, end, data = terms.starts, terms.ends, terms.data
    number = (data[start] >= 0x30) & (data[start] <= 0x39)
    later = np.zeros(len(start), bool)
    if len(start):
        later[1:] = number[1:] & number[:-1] & (start[1:] == end[:-1] + 1) & np.isin(data[end[:-1]], [0x2C, 0x2E])
    return _joined(terms, later & ~_opening(terms))


def _spoken_number(parts: list[int]) -> int:
    """The value of neighbouring number words: 2, 100, 20, 5 is 225."""
    total, current = 0, 0
    for part in parts:
        if part == 100:
            current = max(current, 1) * part
        elif part > 100 and part in SCALES.values():
            total, current = total + max(current, 1) * part, 0
        else:
            current += part
    return total + current


def _spelled_numbers(terms: Tokens, values: np.ndarray) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Terms and value hashes with number words as their numbers, and which terms are numbers.

    Neighbouring words such as "two hundred twenty-five" are one number; "and" parts them.
    """
    at, known = _find(KNOWN_HASHES, values)
    spelled = np.where(known, KNOWN_NUMBERS[at], -1)
    numeral = (terms.data[terms.starts] >= 0x30) & (terms.data[terms.starts] <= 0x39)
    words = np.flatnonzero(spelled >= 0)
    later = np.zeros(len(values), bool)
    after = words[words > 0]
    before, own = spelled[after - 1], spelled[after]
    scale, scale_before = own >= 100, before >= 100
    fits = (scale & ((before >= 0) | numeral[after - 1])) | (scale_before & ~scale) | ((before >= 20) & (before < 100) & (own > 0) & (own < 10))
    later[after] = fits & (terms.starts[after] == terms.ends[after - 1] + 1)
    later &= ~_opening(terms)
    heads = np.flatnonzero((spelled >= 0) & ~later | np.append(later[1:], False) & ~later)
    numbers = []
    for head in heads.tolist():
        end = head + 1
        while end < len(later) and later[end]:
            end += 1
        digits = bytes(terms.data[terms.starts[head]:terms.ends[head]]) if numeral[head] else b""
        parts = [int(digits) if digits.isdigit() and len(digits) < 19 else max(0, int(spelled[head])), *spelled[head + 1:end].tolist()]
        numbers.append(str(_spoken_number(parts)))
    values = values.copy()
    if numbers:
        distinct, which = np.unique(numbers, return_inverse=True)
        values[heads] = _hash_terms(distinct.tolist())[which]
    return _joined(terms, later), values[~later], (numeral | (spelled >= 0))[~later]


def templates(column: pa.Array, common: CommonWords | None = None) -> Templates:
    """Reduce texts to template terms.

    A number starts with a digit or is written in English words.  A name starts with a
    capital, in a word that is not all capitals; the first term of a sentence is a name only
    if it is none of the common words.  A unit follows a number.
    """
    data, offsets = text_bytes(column)
    small = lower(data)
    terms = _numeral_terms(split(small, offsets, NOT_ALPHANUMERIC))
    terms, values, number = _spelled_numbers(terms, terms.hashes())
    start, end, first = terms.starts, terms.ends, _opening(terms)
    if not len(start):
        return Templates(values, values, number, terms.bounds, np.zeros(0, np.int64))
    stops = np.concatenate([[0], np.cumsum(np.isin(data, [0x0A, 0x21, 0x2E, 0x3F]))])
    opens = first.copy()
    opens[1:] |= stops[start[1:]] > stops[end[:-1]]
    capital, last = small != data, len(data) - 1
    accented = data[start] == 0xC3
    second = np.minimum(start + np.where(accented, 2, 1), last)
    upper = np.where(accented, capital[np.minimum(start + 1, last)], capital[start])
    name = upper & (end > second) & ~capital[second] & ~number
    cased = np.where(name & ~opens, -1, np.where(upper | number, 0, 1))
    unsure = np.flatnonzero(name & opens)
    name[unsure] = False if common is None else ~_find(common.hashes, values[unsure])[1]
    at, known = _find(KNOWN_HASHES, values)
    unit = np.zeros(len(start), bool)
    unit[1:] = number[:-1] & ~first[1:] & known[1:] & (KNOWN_NUMBERS[at[1:]] < 0)
    codes = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, values)))
    return Templates(values, codes, number | unit | name, terms.bounds, cased)


def _one_open(texts: Templates, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For windows of plain terms with one placeholder: which window, its hash and the placeholder's term."""
    power, _ = powers(length)
    base = np.zeros(len(start), np.uint64)
    for i in range(length):
        base += texts.values[start + i] * power[i]
    which, hashes, opened = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for i in range(length):
        has = np.flatnonzero(texts.slot[start + i])
        term = start[has] + i
        which.append(has)
        hashes.append(mix(base[has] + (texts.codes[term] - texts.values[term]) * power[i]))
        opened.append(term)
    return np.concatenate(which), np.concatenate(hashes), np.concatenate(opened)


def term_windows(texts: Templates, length: int, wanted: np.ndarray | None = None,
                 information: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and slot pattern hash of the template and the plain windows of each text.

    wanted: bitmap of hashes to look at; others are skipped before their slots are compared.
    information: bits of each term; windows with fewer than LEAST_BITS are left out.
    """
    owner = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(texts.bounds))
    filled = np.concatenate([[0], np.cumsum(texts.slot)])
    start, plain = windows(texts.values, texts.bounds, length)
    _, template = windows(texts.codes, texts.bounds, length)
    slots = filled[start + length] - filled[start]
    # A window without placeholders has no other template than itself.
    some, many = np.flatnonzero((slots > 0) & (slots <= MAX_PLACEHOLDERS * length)), np.flatnonzero(slots > MAX_PLACEHOLDERS * length)
    which, open_hashes, opened = _one_open(texts, start[many], length)
    parts = [(start, plain), (start[some], template[some]), (start[many][which], open_hashes)]
    if information is None:
        enough = [np.ones(len(at), bool) for at, _ in parts]
    else:
        bits = np.concatenate([[0], np.cumsum(information)])
        words = np.concatenate([[0], np.cumsum(np.where(texts.slot, PLACEHOLDER_BITS, information))])
        total = bits[start + length] - bits[start]
        enough = [total >= LEAST_BITS, (words[start + length] - words[start])[some] >= LEAST_BITS,
                  total[many][which] - information[opened] + PLACEHOLDER_BITS >= LEAST_BITS]
    rows, hashes, patterns = [], [], []
    for kind, ((at, found), keep) in enumerate(zip(parts, enough, strict=True)):
        found = mix(found + np.uint64(length + (kind << 20)))
        if wanted is not None:
            keep = keep & ((wanted[(found >> np.uint64(6)) & np.uint64(len(wanted) - 1)] >> (found & np.uint64(63))) & np.uint64(1) == 1)
        at = at[keep]
        rows.append(owner[at])
        hashes.append(found[keep])
        patterns.append(np.array([_pattern(texts, s, length) for s in at], np.int64) if kind else np.zeros(len(at), np.int64))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64), np.concatenate(patterns)


def _pattern(texts: Templates, start: int, length: int) -> int:
    """Which slots of a window hold equal values, as a number."""
    here = slice(start, start + length)
    seen: dict[int, int] = {}
    order = [seen.setdefault(v, len(seen)) for v in texts.values[here][texts.slot[here]].tolist()]
    out = 0
    for position in order:
        out = (out * (length + 1) + position + 1) % (1 << 61)
    return out


def common_words(texts: DataFrame) -> CommonWords:
    """The terms that are common in lower case and less often names; 1 / COMMON_SHARE at most."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = templates(batch.column("text"))
        terms, at = np.unique(found.values, return_inverse=True)
        counts = np.bincount(at, found.cased, len(terms)).astype(np.int64)
        # The number of all terms goes along under the null term.
        return pa.RecordBatch.from_arrays([pa.array([*terms[counts != 0].view(np.int64).tolist(), None], pa.int64()),
                                           pa.array([*counts[counts != 0].tolist(), len(at)], pa.int64())], ["term", "n"])

    counts = map_texts(texts.select("text"), run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = settled(counts)
    total = (counts.filter("term IS NULL").select("n").first() or [0])[0]
    common = counts.filter(F.col("term").isNotNull() & (F.col("n") >= max(1.0, COMMON_SHARE * total))).toArrow()
    hashes, n = common.column("term").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order = np.argsort(hashes)
    # A small corpus says little about how common a word is: it counts as part of one in which a single use is rare.
    return CommonWords(hashes[order], -np.log2(n[order] / (total + 1 / COMMON_SHARE)))


def _item_forms(benchmark: DataFrame, common: CommonWords) -> DataFrame:
    """item_id, text, number of terms and form of each item; items with one form differ in replaced values only."""
    words = benchmark.sparkSession.sparkContext.broadcast(common)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = templates(batch.column("text"), words.value)
        forms = []
        for low, high in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True):
            alike = texts.slot[low:high].sum() <= MAX_PLACEHOLDERS * (high - low)
            own = (texts.codes if alike else texts.values)[low:high]
            _, found = windows(own, np.array([0, high - low]), max(1, high - low))
            forms.append(int(mix(found + np.uint64(_pattern(texts, low, high - low)))[0]) if len(found) else 0)
        return pa.RecordBatch.from_arrays([batch.column("item_id").cast(pa.int64()), batch.column("text"), pa.array(np.diff(texts.bounds), pa.int64()),
                                           pa.array(np.array(forms, np.uint64).view(np.int64))], ["item_id", "text", "terms", "form"])

    return map_texts(benchmark.select("item_id", "text"), run, "item_id long, text string, terms long, form long").filter("terms > 0")


def item_windows(benchmark: DataFrame, common: CommonWords) -> tuple[DataFrame, list[int]]:
    """The windows that are evidence, each with the smallest item_id that has it, and the window lengths in use."""
    items = settled(_item_forms(benchmark, common))
    short = items.filter(F.col("terms") < WINDOW_TERMS).select("terms").distinct()
    lengths = [*sorted(r["terms"] for r in short.collect()), WINDOW_TERMS]
    words = benchmark.sparkSession.sparkContext.broadcast(common)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = templates(batch.column("text"), words.value)
        size, parts = np.diff(texts.bounds), []
        for length in lengths:
            row, found, pattern = term_windows(texts, length, information=words.value.information(texts))
            fits = (size[row] == length) | (length == WINDOW_TERMS)
            parts.append((row[fits], found[fits], pattern[fits]))
        row, found, pattern = (np.concatenate(c) for c in zip(*parts, strict=True))
        return pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in ("item_id", "form")), pa.array(found), pa.array(pattern)],
                                          ["item_id", "form", "window", "pattern"])

    found = map_texts(items.select("item_id", "form", "text"), run, "item_id long, form long, window long, pattern long")
    by_form = found.groupBy("form", "window", "pattern").agg(F.min("item_id").alias("item_id"))
    shared = by_form.withColumn("owners", F.count("*").over(Window.partitionBy("window", "pattern")))
    least = F.min("owners").over(Window.partitionBy("form"))
    allowed = max(2.0, INSTRUCTION_SHARE * items.select("form").distinct().count())
    telling = shared.withColumn("least", least).filter((F.col("owners") <= allowed) | (F.col("owners") == F.col("least")))
    return settled(telling.groupBy("window", "pattern").agg(F.min("item_id").alias("item_id"))), lengths


def _window_filter(items: DataFrame) -> np.ndarray:
    """Bitmap of the hashes of all benchmark windows, of fixed size."""
    word = F.shiftright("window", 6).bitwiseAND(F.lit(FILTER_BITS // 64 - 1))
    bits = items.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(window & 63 AS int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[bits.column("word").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    return out


def _matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, digest of the text, item_id and n windows for each document text with benchmark windows."""
    common = common_words(documents.select("text").union(benchmark.select("text")))
    items, lengths = item_windows(benchmark, common)
    context = documents.sparkSession.sparkContext
    words, wanted = context.broadcast(common), context.broadcast(_window_filter(items))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = templates(batch.column("text"), words.value)
        row, found, pattern = (np.concatenate(c) for c in zip(*(term_windows(texts, length, wanted.value) for length in lengths), strict=True))
        return pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in ("doc_id", "digest")), pa.array(found), pa.array(pattern)],
                                          ["doc_id", "digest", "window", "pattern"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), "text")
    found = map_texts(texts, run, "doc_id long, digest long, window long, pattern long")
    counted = found.groupBy("doc_id", "digest", "window", "pattern").agg(F.count("*").alias("n"))
    return counted.join(items, ["window", "pattern"]).groupBy("doc_id", "digest", "item_id").agg(F.sum("n").alias("n"))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item or a window of one: doc_id, item_id, n_windows.

    n_windows counts the document's matching windows.  A window that several items have
    counts for the smallest item_id, so that items with a common text do not multiply the
    result.  Clean documents have no row; null and empty texts match nothing, nor do items
    too short or too common to tell from ordinary text.  Rows with one doc_id, null
    included, are one document.
    """
    return _matches(documents, benchmark).groupBy("doc_id", "item_id").agg(F.sum("n").alias("n_windows"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows, with all their columns, without benchmark text.

    Each row is judged by its own text, whatever other rows have its doc_id; that may be null.
    """
    found = _matches(documents, benchmark).select(F.col("doc_id").alias("found_id"), F.col("digest").alias("found_digest")).distinct()
    left, right = documents.alias("documents"), found.alias("found")
    same = F.col("documents.doc_id").eqNullSafe(F.col("found.found_id")) & (F.xxhash64("documents.text") == F.col("found.found_digest"))
    return left.join(right, same, "left_anti")
