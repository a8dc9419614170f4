"""Pack documents into fixed-length sequences along a space-filling curve.

Each document is a vector of hashed words, projected to a few dimensions. The
Hilbert curve through that space gives every document a place such that
neighbours on the curve are similar. Documents are range-partitioned and sorted
by that place, and laid end to end; a sequence thus holds related text. Texts
are tokenised after the sort, so token ids are never shuffled.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showstats.llm.words import Texts, texts

DIMENSIONS, DEPTH = 4, 12
#: Sixteen bits as a number from -0.5 to 0.5.
CENTRED = np.arange(1 << 16) / 0xFFFF - 0.5
#: Bytes of remembered words and their ids for each Python worker.
MEMORY = 24_000_000
#: Bytes of text that are encoded at a time.
TEXT_BYTES = 8_000_000
#: Words that are split here: up to 64 printable ASCII characters and accented Latin letters (but İ, whose lower case is two characters).
PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]{1,64}").fullmatch
#: Pieces of words that are remembered.
PIECES = 1 << 17
#: The characters by which byte-level tokenizers write the bytes that are not printable in Latin-1.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}


def hilbert_index(points: np.ndarray, depth: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole coordinates below 2**depth.

    Goes down the levels of the curve: at each, the orthant is found in the
    cell's own frame, as Gray code, and the frame turns for the next level.
    """
    n, dims = points.shape
    index, entry, turn = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    mask = (1 << dims) - 1

    def rotated(x: np.ndarray, by: np.ndarray) -> np.ndarray:
        by = by % dims
        return ((x >> by) | (x << (dims - by))) & mask

    for level in range(depth - 1, -1, -1):
        orthant = sum(((points[:, d] >> level) & 1).astype(np.int64) << d for d in range(dims))
        place = rotated(orthant ^ entry, turn + 1)
        for shift in (1, 2, 4):
            place ^= place >> shift
        index = (index << dims) | place
        before = np.where(place == 0, 0, 2 * ((place - 1) // 2))
        start = before ^ (before >> 1)
        entry ^= rotated(start, dims - (turn + 1) % dims)
        odd = np.where(place % 2 == 1, place, np.maximum(place - 1, 0))
        ones = np.zeros(n, dtype=np.int64)
        running = np.ones(n, dtype=bool)
        for d in range(dims):  # trailing ones of the place say which axis the cell leaves along
            running &= ((odd >> d) & 1).astype(bool)
            ones += running
        turn = (turn + np.where(place == 0, 0, ones) + 1) % dims
    return index


def curve_axes(t: Texts) -> np.ndarray:
    """Each document's hashed words as a point; documents without words lie in the middle of the space."""
    parts, rows = t.word_hashes().view("<u2").reshape(-1, DIMENSIONS), t.word_rows()
    scale = np.sqrt(12 / np.maximum(t.n_words, 1))
    # Sixteen bits of the word's hash, summed, are close to normally distributed over documents.
    return np.column_stack([np.bincount(rows, weights=CENTRED[parts[:, d]], minlength=len(t)) * scale for d in range(DIMENSIONS)])


@F.arrow_udf(T.LongType())
def curve_place(column: pa.Array) -> pa.Array:
    """Each document's place on the curve."""
    axes = np.concatenate([np.empty((0, DIMENSIONS)), *(curve_axes(t) for _, t in texts(column))])
    share = 1 / (1 + np.exp(-1.702 * axes))
    return pa.array(hilbert_index((share * ((1 << DEPTH) - 1)).astype(np.int64), DEPTH))


def plain_split(file: str) -> Callable[[str], list[str]] | None:
    """How a tokenizer splits a lower-cased plain word; None if it isn't of the kind known here.

    That kind lower-cases texts, and splits them into runs of letters, single
    digits, runs of other signs, and endings such as ``'re``.
    """
    with open(file, encoding="utf-8") as f:
        found = json.load(f)
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    known = {
        "truncation": None,
        "padding": None,
        "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, spaces, {"type": "Lowercase"}]},
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ]},
    }
    if any(found.get(k) != v for k, v in known.items()):
        return None
    return re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+").findall


class WordTokens:
    """Token ids of texts by a tokenizer that never joins text across white space.

    Each distinct word is encoded once and remembered. When the words held take
    more than MEMORY bytes, the half that fewer texts have used is forgotten.
    Plain words are put together from their pieces, as many words differ by a
    comma only.
    """

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.split = plain_split(file)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)").search
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())
        #: In how many lots of text each word was; halved whenever words are forgotten.
        self.uses = np.zeros(0, dtype=np.int64)
        model = self.tokenizer.model

        @functools.lru_cache(PIECES)
        def piece(text: str) -> bytes:
            if not text.isascii():
                text = text.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)
            ids = [token.id for token in model.tokenize(text)]
            return struct.pack(f"<{len(ids)}I", *ids)

        self.piece = piece

    def learn(self, words: pa.Array) -> None:
        """Encode and remember new words."""
        ids, others = [], []
        piece, split, added = self.piece, self.split, self.added
        for text in words.to_pylist():
            if split and PLAIN(text) and not added(text):
                parts = split(text.lower())
                ids.append(piece(parts[0]) if len(parts) == 1 else b"".join(map(piece, parts)))
            else:
                others.append((len(ids), text))
                ids.append(b"")
        found = self.tokenizer.encode_batch_fast([text for _, text in others], add_special_tokens=False)
        for (at, _), one in zip(others, found):
            numbers = one.ids
            ids[at] = struct.pack(f"<{len(numbers)}I", *numbers)
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays([self.ids, pa.array(ids, pa.large_binary())])
        self.uses = np.append(self.uses, np.zeros(len(words), dtype=np.int64))

    def forget(self) -> None:
        """Keep the more used half of the words."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2])
        self.words, self.ids, self.uses = self.words.take(pa.array(kept)), self.ids.take(pa.array(kept)), self.uses[kept] // 2

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if not texts:
            return []
        while self.words.nbytes + self.ids.nbytes > MEMORY:
            self.forget()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = split.flatten().dictionary_encode()
        place = pc.index_in(words.dictionary, value_set=self.words)
        known = len(self.words)
        new = place.is_null().to_numpy(zero_copy_only=False)
        self.learn(words.dictionary.filter(pa.array(new)))
        place = place.fill_null(0).to_numpy().astype(np.int64)
        place[new] = np.arange(known, len(self.words))
        self.uses[place] += 1
        ids = self.ids.take(pa.array(place[words.indices.to_numpy()]))
        # A text has one word at least, if only an empty one.
        _, ends, held = ids.buffers()
        at = np.frombuffer(ends, dtype=np.int64)[split.offsets.to_numpy()].tolist()
        return [held[a:b].to_pybytes() if a < b else b"" for a, b in zip(at, at[1:])]


@functools.lru_cache(1)
def word_tokens(file: str) -> WordTokens:
    """The tokenizer of this Python worker, which keeps its words from task to task."""
    return WordTokens(file)


def encoded(batches: Iterator[pa.RecordBatch], tokens: WordTokens) -> Iterator[tuple[int | None, bytes]]:
    """doc_id and ids of each document, encoded about TEXT_BYTES of text at a time."""
    for batch in batches:
        names, held, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            names.append(doc_id)
            held.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(held[-1])
            if size > TEXT_BYTES:
                yield from zip(names, tokens.encode(held))
                names, held, size = [], [], 0
        yield from zip(names, tokens.encode(held))


def sequence_ends(length: int, size: int) -> list[int]:
    """Lengths of the sequences that hold a partition's last tokens: powers of two need no padding."""
    return [1 << k for k in range(size.bit_length() - 1, -1, -1) if length >> k & 1]


def pack(documents: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Lay all documents into sequences of at most `size` tokens (a power of two).

    A document's ids are its text's, then end_id; a null text counts as empty.
    Returns one row per piece of a document: doc_id, start (ids of the document
    before it), length, ids (binary, little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (in the sequence, from 0 without gaps). All sequences
    are full except a partition's last, which are powers of two and so need no
    padding either. Repeated rows are packed as often as they occur.
    """
    end = struct.pack("<I", end_id)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used = TaskContext.get().partitionId() << 33, 0
        open_: list[tuple] = []  # pieces of the sequence that is being filled
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for doc_id, text_ids in encoded(batches, word_tokens(tokenizer_file)):
            held = memoryview(text_ids + end)
            count, start = len(held) // 4, 0
            while start < count:
                length = min(size - used, count - start)
                open_.append((doc_id, start, length, bytes(held[4 * start : 4 * (start + length)]), count, sequence, used))
                start, used = start + length, used + length
                if used == size:
                    rows += open_
                    open_, sequence, used = [], sequence + 1, 0
            if len(rows) >= 2000:
                yield flush()
                rows = []
        room = sequence_ends(used, size)
        offset = 0
        for doc_id, start, length, ids, count, _, _ in open_:
            while length:
                part = min(length, room[0] - offset)
                rows.append((doc_id, start, part, ids[: 4 * part], count, sequence, offset))
                start, length, ids, offset = start + part, length - part, ids[4 * part :], offset + part
                if offset == room[0]:
                    room, offset, sequence = room[1:], 0, sequence + 1
        yield flush()

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    placed = documents.select("doc_id", "text", curve_place("text").alias("place"), F.xxhash64("doc_id").alias("tie"))
    return placed.repartitionByRange("place", "tie").sortWithinPartitions("place", "tie", "text").select("doc_id", "text").mapInArrow(packed, schema)


def ids_crc32(ids: str) -> Column:
    """Unsigned crc32 of each piece's ids."""
    return F.crc32(ids)
