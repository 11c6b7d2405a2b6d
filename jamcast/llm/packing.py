"""Pack tokenised documents into training sequences of fixed capacity.

A document longer than a sequence is cut at multiples of the capacity; the pieces are
placed by first-fit decreasing.  The first bin with room is found in a tournament tree
over the bins' free capacities, in logarithmic time.  Documents are shuffled by a hash
into random groups that are packed independently, so no task needs the whole corpus.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.llm.words import map_texts

CAPACITY = 4096
END_OF_DOCUMENT = 2
GROUP_PIECES = 8192
# Pieces handed on at once, as each may hold all ids of a sequence.
BATCH_PIECES = 1024
# Words whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 500_000
_PROBE = ["token", "Thndatrewh,", "élèveÉtioné.", "Straßenbahn###", "ñandúción!?'"]


class WordTokenizer:
    """Ids of whole texts from a tokenizers file, remembered word by word.

    Most words of a corpus repeat, and the tokenizer drops white space, so a text's ids are
    those of its words.  A word of plain Latin letters, with or without punctuation behind
    it, is looked up in the tokenizer's model directly.  Both shortcuts are checked against
    the tokenizer when it is loaded; otherwise whole texts are encoded.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        self.letters: dict[str, bytes] = {}
        self.spelling: dict[int, str] = {}
        self.plain = re.compile(r"(?!)")
        self.by_word = self._encode([" ".join(_PROBE), " \n"]) == [b"".join(self._encode(_PROBE)), b""]
        if self.by_word and self.tokenizer.normalizer and self.tokenizer.pre_tokenizer:
            for letter in filter(str.isalpha, map(chr, range(0x250))):
                parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))
                if len(parts) == 1:
                    self.spelling[ord(letter)] = parts[0][0]
            self.plain = re.compile(f"([{''.join(map(chr, self.spelling))}]+)([{re.escape(string.punctuation)}]*)")
            if [self._plain_word(*self.plain.fullmatch(word).groups()) for word in _PROBE] != self._encode(_PROBE):
                self.plain = re.compile(r"(?!)")

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain_word(self, core: str, tail: str) -> bytes:
        spelled = core.translate(self.spelling)
        if spelled not in self.letters:
            self.letters[spelled] = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        if tail and tail not in self.letters:
            self.letters[tail] = self._encode([tail])[0]
        return self.letters[spelled] + self.letters[tail] if tail else self.letters[spelled]

    def _learn(self, words: list[bytes]) -> None:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.letters.clear()
        rest = []
        for word in set(words).difference(self.known):
            text = word.decode()
            if match := self.plain.fullmatch(text):
                self.known[word] = self._plain_word(*match.groups())
            else:
                rest.append(text)
        self.known.update(zip(map(str.encode, rest), self._encode(rest), strict=True))

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers, little-endian as the workers are."""
        if not self.by_word:
            return self._encode([text])[0]
        words = text.encode().split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            # Long texts are learnt in parts, as their words may exceed what is remembered.
            parts = []
            for at in range(0, len(words), REMEMBERED_WORDS):
                part = words[at:at + REMEMBERED_WORDS]
                self._learn(part)
                parts += map(self.known.__getitem__, part)
            return b"".join(parts)


_loaded: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file, loaded once per process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT,
                 with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most `capacity` token ids, an end id closing each document.

    A null or empty text is its end id alone.  with_ids adds the ids themselves.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder, rows, ids = tokenizer(tokenizer_file), [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            data = encoder.encode(text or "") + end
            for at in range(0, len(data), 4 * capacity):
                piece = data[at:at + 4 * capacity]
                rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(data) // 4))
                if with_ids:
                    ids.append(np.frombuffer(piece, "<u4").astype(np.int32))
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
        if with_ids:
            return pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"])
        return pa.RecordBatch.from_arrays(columns, names)

    return map_texts(documents.select("doc_id", "text"), cut, PIECES + (", ids array<int>" if with_ids else ""))


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; longer items first, ties in the given order."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)  # a node holds the largest free capacity below it
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        need, node = int(lengths[item]), 1
        while node < leaves:
            node = 2 * node if free[2 * node] >= need else 2 * node + 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES, seed: int = 7) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to `capacity` tokens.

    A group holds up to `group_pieces` pieces of documents in random order.  Sequence ids
    are unique, not consecutive.  An empty input gives an empty result.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id, waiting = TaskContext.get().partitionId() << 40, []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            group = pa.Table.from_batches(waiting)
            waiting.clear()
            bins, offsets = first_fit_decreasing(group.column("length").to_numpy(), capacity)
            group = group.append_column("sequence_id", pa.array(bins + next_id)).append_column("offset", pa.array(offsets))
            next_id += int(bins.max()) + 1
            yield from group.to_batches(BATCH_PIECES)

        for batch in batches:
            while batch.num_rows:
                room = group_pieces - sum(b.num_rows for b in waiting)
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in waiting) == group_pieces:
                    yield from packed()
        if sum(b.num_rows for b in waiting):
            yield from packed()

    order = F.xxhash64("doc_id", F.lit(seed))
    shuffled = pieces.repartition(order).sortWithinPartitions(order, "doc_id", "start")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return shuffled.mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    A sequence is the ids of its pieces by offset.  Without ids, only their places and
    checksums are returned.
    """
    return pack_pieces(token_pieces(documents, tokenizer_file, capacity, with_ids=with_ids), capacity)
