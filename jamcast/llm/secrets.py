"""Find secrets in texts: known forms by pattern, unknown ones by their token efficiency.

A vocabulary learnt from ordinary text spends few tokens on words and many on random
strings.  A long run of key characters that needs a token for every two characters or so
is therefore a likely credential, unless it is a known kind of digest or identifier.  Runs
such as paths are judged part by part, so that their words do not hide a credential.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from jamcast.llm.words import map_texts, slices

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS = 12, 18

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Random base64 has about 1.3 characters a token, words and paths have 2.5 and more.
MAX_CHARS_PER_TOKEN = 1.9
# Rare compound words come close to that; they have no digits.
MAX_CHARS_PER_TOKEN_OF_LETTERS = 1.7
LEAST_CHARS = 20
# A key may hold a part that looks like a word, at a cost of so many characters.
WORD_IN_KEY = 6
PART = re.compile(r"[A-Za-z0-9]+")
# Digests (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512) and UUIDs.
DIGEST = re.compile(r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![A-Za-z0-9])")
# Plain numbers and nucleotides.
KNOWN = re.compile(r"[0-9+/_=-]+|[ACGTUN]+|[acgtun]+")
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]  # start, kind, end, in code points

_encodings: dict = {}


def encoding(rank_file: str):
    """The worker's encoding for a file of ranks, loaded once per process."""
    if rank_file not in _encodings:
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[rank_file] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[rank_file]


def is_random(text: str, vocabulary) -> bool:
    """Whether a run of key characters is neither words nor numbers."""
    if len(text) < LEAST_CHARS or KNOWN.fullmatch(text):
        return False
    limit = MAX_CHARS_PER_TOKEN if re.search(r"[0-9]", text) else MAX_CHARS_PER_TOKEN_OF_LETTERS
    return len(text) <= limit * len(vocabulary.encode_ordinary(text))


def random_parts(run: str, vocabulary) -> list[tuple[int, int]]:
    """Ranges of a run of key characters that are random, without the words before and after.

    Parts between separators score by their tokens above the limit; a range grows while its
    score does not fall far below its best.
    """
    found, start, end, score, best = [], 0, 0, 0.0, 0.0

    def close() -> None:
        stop = len(run) if not run[end:].strip("=") else end  # padding belongs to the key
        if best > 0 and is_random(run[start:stop], vocabulary):
            found.append((start, stop))

    for part in PART.finditer(run):
        gain = MAX_CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(part.group())) - len(part.group()) - 1
        if score + gain <= max(0.0, best - WORD_IN_KEY):
            close()
            score = best = 0.0
            if gain <= 0:
                continue
        if best == 0:
            start = part.start()
        score += gain
        if score > best - 1:  # a last single letter belongs to the key
            best, end = max(best, score), part.end()
    close()
    # A short key with separators may only be random as a whole.
    return found or [(0, len(run))] * is_random(run, vocabulary)


def find_spans(text: str, vocabulary) -> list[Span]:
    """All secrets of a text by start, then kind; the method's own never overlap the patterns'."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    found, at, reached = [], 0, 0
    for m in CANDIDATE.finditer(text):
        # What the patterns found, and digests, cut the run into pieces.
        cuts = [(d.start(), d.end()) for d in DIGEST.finditer(text, m.start(), m.end())]
        while at < len(spans) and spans[at][0] < m.end():
            cuts.append((spans[at][0], spans[at][2]))
            at += 1
        begin = max(m.start(), reached)
        for start, end in [*sorted(cuts), (m.end(), m.end())]:
            if start - begin >= LEAST_CHARS:
                found += [(begin + a, 3, begin + b) for a, b in random_parts(text[begin:start], vocabulary)]
            begin = max(begin, end)
        reached = max(reached, begin)
    return sorted(spans + found)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document the secrets found in its whole text.

    Returns doc_id, the number of spans of each pattern, base_sha256 over the patterns'
    spans and spans, all as kind:start:end.  A null text is empty and has none.
    """

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary, rows = encoding(rank_file), []
        for text in batch.column("text").to_pylist():
            spans = find_spans(text or "", vocabulary)
            base = [s for s in spans if s[1] < 3]
            counts = [sum(s[1] == kind for s in base) for kind in range(3)]
            rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.string()] * 2, strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return map_texts(documents.select("doc_id", "text"), scan,
                     "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str, spans: list[Span], mark: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(documents: DataFrame, rank_file: str, mark: str = "<secret>") -> DataFrame:
    """The same rows and columns with every secret replaced by a mark; n_chars follows the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                vocabulary = encoding(rank_file)
                texts = [t and redact(t, find_spans(t, vocabulary), mark) for t in batch.column("text").to_pylist()]
                new = {"text": texts}
                if "n_chars" in batch.schema.names:
                    old = zip(batch.column("text").to_pylist(), batch.column("n_chars").to_pylist(), texts, strict=True)
                    new["n_chars"] = [n if before == after else len(after) for before, n, after in old]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema], schema=batch.schema)

    return documents.mapInArrow(run, documents.schema)
