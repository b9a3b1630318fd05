"""Packing tokenized documents into training sequences of balanced attention cost."""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from beatlens.llm.texts import read_table

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How the byte-level BPE splits texts before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NOT_BY_WORD = re.compile(r" \s|\s |\0|<\|endoftext\|>")
# The tokenizer's own special text, and its id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_OF_TEXT_ID = 1
SEQUENCE_TOKENS = 2048
# Documents are packed in groups of about this many tokens, which bounds a task's memory.
GROUP_TOKENS = 2_000_000
CACHED_WORDS = 600_000
CACHED_LENGTH = 64
PIECES = "doc_id {}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class Encoder(dict):
    """Maps a word with its leading space to its token ids, as little-endian unsigned 32-bit integers.

    Byte-level BPE never merges across a single space between words, so a text's
    ids are its words' ids in a row, and frequent words are encoded once. Texts with a space
    next to other white space are encoded whole, since such runs can form tokens, and so are those with a special token's text.
    """

    def __init__(self, path: str):
        import tiktoken

        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)

    def whole(self, text: str) -> bytes:
        ids = self.bpe.encode(text, allowed_special="all")
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(word)
        if len(self) < CACHED_WORDS and len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if NOT_BY_WORD.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


@cache
def encoder(path: str) -> Encoder:
    """One encoder a Python worker, kept from task to task with the words it has met."""
    return Encoder(path)


def attention_cost(tokens: np.ndarray | int) -> np.ndarray | float:
    """Relative cost of a document's piece: linear in its tokens plus the quadratic part of attention within it."""
    return tokens + tokens * tokens / SEQUENCE_TOKENS


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that lay documents of these lengths into sequences.

    Documents over ``capacity`` fill whole sequences first. The rest go, longest
    first, to the sequence of the lowest cost so far that has room; where none has, the document is
    cut over the cheapest sequences with room left. The sequences' total room is
    the documents' total length: all are full but those for the last tokens, whose sizes are
    powers of two.
    """
    sequence = 0
    full = lengths // capacity
    for doc in np.flatnonzero(full):
        for part in range(int(full[doc])):
            yield int(doc), part * capacity, capacity, sequence, 0
            sequence += 1
    rest = lengths - full * capacity
    total = int(rest.sum())
    sizes = [capacity] * (total // capacity) + [1 << k for k in reversed(range(capacity.bit_length())) if total % capacity >> k & 1]
    room, used = np.array(sizes, np.int64), np.zeros(len(sizes), np.int64)
    cost = np.zeros(len(sizes))
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(full[doc]) * capacity, int(rest[doc])
        while left:
            fits = np.where(room >= left, cost, np.inf)
            at = int(fits.argmin())
            if room[at] < left:
                at = int(np.where(room > 0, cost, np.inf).argmin())
            n = min(left, int(room[at]))
            yield int(doc), start, n, sequence + at, int(used[at])
            room[at] -= n
            used[at] += n
            cost[at] += attention_cost(n)
            start, left = start + n, left - n


def pack_documents(docs: DataFrame, tokenizer_path: str, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of at most 2048 tokens.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset``. An end-of-text id closes every document, so an
    empty or NULL text is one token. Each task packs the rows it reads, a group
    of about ``group_tokens`` at a time: nothing is shuffled. Repeated rows are packed
    once each. ``sequence_id`` is unique, not gapless.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        end = np.array([END_OF_TEXT_ID], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        ids: list = []
        tokens: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal first, held
            lengths = np.array([len(x) // 4 for x in tokens], np.int64)
            pieces = list(pack(lengths))
            doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
            crc = np.fromiter((zlib.crc32(memoryview(tokens[d])[4 * s : 4 * (s + n)]) for d, s, n, _, _ in pieces), np.int64, len(pieces))
            columns = [pa.array(ids, id_type).take(pa.array(doc)), *map(pa.array, (start, length, crc, lengths[doc], sequence + first, offset))]
            first += int(sequence.max()) + 1
            ids.clear(), tokens.clear()
            held = 0
            return pa.RecordBatch.from_arrays(columns, names)

        id_type, names = None, [x.split()[0] for x in PIECES.split(", ")]
        for batch in rows:
            id_type = batch["doc_id"].type
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id.as_py())
                tokens.append(encode(text.as_py() or "") + end)
                held += len(tokens[-1]) // 4
                if held >= group_tokens:
                    yield flush()
        if tokens:
            yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, PIECES.format(kind))


def tokenizer_file() -> str:
    """The ranks of the byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
