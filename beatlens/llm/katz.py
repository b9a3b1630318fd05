"""Language-model scores: a bigram model with Katz backoff, learned from and applied to a whole corpus.

A word's count and its pairs' counts are needed wherever the word stands, but the tables are as large as
the corpus's vocabulary. So documents are cut into blocks with a local vocabulary. Each block asks the owners of its words,
then of its word pairs, for what it lacks: one packed array for each (block, owner), answered in the same order.
A hot word costs one entry a block, not one a token, and no table is held whole anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.llm.texts import read_table
from beatlens.sources.storage import new_run_folder, write_parquet

BLOCK_TOKENS = 2_000_000
# Counts up to this one are discounted by Good-Turing; higher ones are reliable.
DISCOUNTED = 5
END, START = 0, 1
KEY_MASK = np.uint64((1 << 48) - 1)


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, equal places of all numbers together."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def katz_discounts(times: np.ndarray) -> np.ndarray:
    """What is kept of each count from 0 to ``DISCOUNTED``, given how many events have each count from 0 to one more.

    Good-Turing ratios, scaled so that higher counts stay whole. Where a corpus is too
    small for them (a ratio outside 0 to 1), the same amount is taken off every count instead.
    """
    counts = np.arange(1, DISCOUNTED + 1)
    kept = np.ones(DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (DISCOUNTED + 1) * times[-1] / times[1]
        ratio = ((counts + 1) * times[2:] / (counts * times[1:-1]) - common) / (1 - common)
    if not np.all((ratio > 0) & (ratio < 1)):
        ratio = 1 - max(0.1, times[1] / max(times[1] + 2 * times[2], 1) * 0.9) / counts
    kept[1:] = ratio
    return kept


def kept_counts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, discounts[np.minimum(counts, DISCOUNTED)], 1.0)


class Numbers(dict):
    """Numbers words in the order in which they appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def corpus_blocks(docs: DataFrame) -> DataFrame:
    """Documents as blocks of word numbers: a row has its documents, their lengths, the tokens and the words' keys."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["block", "doc_ids", "held_out", "sizes", "tokens", "words"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, id_type = TaskContext.get().partitionId() << 32, None
        ids, held, parts, numbers, size = [], [], [], Numbers({b"\n": END, b"\t": START}), 0

        def flush() -> pa.RecordBatch:
            words = list(numbers)[2:]
            keys = np.r_[np.array([END, START], np.uint64), np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)]
            sizes = np.fromiter(map(len, parts), np.int32, len(parts))
            binary = [pa.array([pack(x)], pa.binary()) for x in (np.array(held, np.uint8), sizes, np.concatenate(parts), keys)]
            return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([ids], pa.list_(id_type)), *binary], names)

        for batch in rows:
            id_type = batch["doc_id"].type
            for doc_id, text, out in zip(batch["doc_id"], batch["text"], batch["held_out"]):
                words = (text.as_py() or b"").lower().split()
                parts.append(np.fromiter(map(numbers.__getitem__, [*words, b"\n"]), np.int32, len(words) + 1))
                ids.append(doc_id.as_py())
                held.append(bool(out.as_py()))
                size += len(words) + 1
                if size >= BLOCK_TOKENS:
                    yield flush()
                    block += 1
                    ids, held, parts, numbers, size = [], [], [], Numbers({b"\n": END, b"\t": START}), 0
        if parts:
            yield flush()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), "held_out").mapInArrow(
        batches, f"block bigint, doc_ids array<{kind}>, held_out binary, sizes binary, tokens binary, words binary"
    )


class Block:
    """A block's tokens, and which owner is asked for each of its words and word pairs."""

    def __init__(self, row: dict, owners: int):
        self.sizes, self.tokens = unpack(row["sizes"], np.int32), unpack(row["tokens"], np.int32)
        self.keys, self.owners = unpack(row["words"], np.uint64), owners
        self.learned = np.repeat(unpack(row["held_out"], np.uint8) == 0, self.sizes)
        owner = self.keys % np.uint64(owners)
        self.word_order = np.argsort(owner, kind="stable")
        self.word_cuts = np.searchsorted(owner[self.word_order], np.arange(owners + 1, dtype=np.uint64))

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.tokens[self.learned], minlength=len(self.keys))

    def take_words(self, answers: list[dict]) -> None:
        """Set ``totals``, every word's count in the training documents, from the owners' answers."""
        self.totals = np.zeros(len(self.keys), np.int64)
        self.totals[self.word_order] = np.concatenate([unpack(x["totals"], np.int64) for x in sorted(answers, key=lambda x: x["owner"])])

    def find_pairs(self, tokens: int) -> None:
        """Set the distinct pairs of a word and the one before it, in the order of their owners.

        All pairs of a first word have one owner; a word with more than an owner's share of all
        ``tokens`` is split over several by the second word.
        """
        before = np.r_[START, self.tokens[:-1]].astype(np.int64)
        before[np.cumsum(self.sizes)[:-1]] = START
        pairs, inverse = np.unique(before * len(self.keys) + self.tokens, return_inverse=True)
        first, second = np.divmod(pairs, len(self.keys))
        self.followed = self.totals.copy()
        self.followed[START] = self.totals[END]
        parts = 1 + self.followed * self.owners // max(tokens, 1)
        self.split = parts > 1
        owner = (self.keys[first] % np.uint64(self.owners) + self.keys[second] % parts[first].astype(np.uint64)) % np.uint64(self.owners)
        order = np.argsort(owner, kind="stable")
        self.first, self.second, owner = first[order], second[order], owner[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.pair_of_token = place[inverse]
        self.pair_cuts = np.searchsorted(owner, np.arange(self.owners + 1, dtype=np.uint64))
        self.run_starts = np.flatnonzero(np.r_[True, (np.diff(self.first) != 0) | (np.diff(owner) != 0)])
        self.run_cuts = np.searchsorted(self.run_starts, self.pair_cuts)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*rows), schema)], schema=schema) if rows else pa.RecordBatch.from_pylist([], schema)


def _schema(**kinds: pa.DataType) -> pa.Schema:
    return pa.schema(list(kinds.items()))


def count_words(blocks: DataFrame, owners: int) -> DataFrame:
    """For each (``block``, ``owner``) the ``totals`` of its words; an owner's first row has ``stats`` of all its words.

    ``stats``: how many words have each count from 0 to ``DISCOUNTED`` + 1, how many have any, and the sum of the counts.
    """
    asked = _schema(owner=pa.int64(), block=pa.int64(), keys=pa.binary(), counts=pa.binary())
    answered = _schema(owner=pa.int64(), block=pa.int64(), totals=pa.binary(), stats=pa.list_(pa.int64()))

    def ask(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in rows for row in batch.to_pylist()):
            block = Block(row, owners)
            keys, counts, cuts = block.keys[block.word_order], block.word_counts()[block.word_order], block.word_cuts
            yield _table([(k, row["block"], pack(keys[a:b]), pack(counts[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b], asked)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [unpack(row["keys"], np.uint64) for row in rows]
        _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(inverse, np.concatenate([unpack(row["counts"], np.int64) for row in rows])).astype(np.int64)
        stats = [*np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[:-1].tolist(), int((totals > 0).sum()), int(totals.sum())]
        own = np.split(totals[inverse], np.cumsum([len(x) for x in keys])[:-1])
        return pa.Table.from_batches([_table([(row["owner"], row["block"], pack(x), None if k else stats) for k, (row, x) in enumerate(zip(rows, own))], answered)])

    return blocks.mapInArrow(ask, "owner bigint, block bigint, keys binary, counts binary").groupBy("owner").applyInArrow(
        answer, "owner bigint, block bigint, totals binary, stats array<bigint>"
    )


def count_pairs(blocks: DataFrame, owners: int, tokens: int, word_discounts: np.ndarray) -> DataFrame:
    """For each (``block``, ``owner``) the ``totals`` of its pairs, and what backing off from each first word needs.

    ``rare``: how many words follow it once, twice, and so on up to ``DISCOUNTED`` times; ``seen``: the unigram
    probability of all words that follow it; both are 0 where the block has no unseen pair to back off for. An owner's first row has ``stats`` (how many pairs have each count) and ``split``:
    the same two for its part of the words that several owners share.
    """
    asked = _schema(owner=pa.int64(), block=pa.int64(), **dict.fromkeys(("firsts", "runs", "split", "seconds", "counts", "words"), pa.binary()))
    part = pa.struct([("key", pa.int64()), ("rare", pa.list_(pa.int64())), ("seen", pa.float64())])
    answered = _schema(owner=pa.int64(), block=pa.int64(), totals=pa.binary(), rare=pa.binary(), seen=pa.binary(), stats=pa.list_(pa.int64()), split=pa.list_(part))

    def ask(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in rows for row in batch.to_pylist()):
            block = Block(row, owners)
            block.take_words(row["word_answers"])
            block.find_pairs(tokens)
            counts = np.bincount(block.pair_of_token[block.learned], minlength=len(block.first)).astype(np.int32)
            runs = np.diff(np.r_[block.run_starts, len(block.first)]).astype(np.int32)
            heads = block.first[block.run_starts]
            for k, (a, b, c, d) in enumerate(zip(block.pair_cuts, block.pair_cuts[1:], block.run_cuts, block.run_cuts[1:])):
                if a < b:
                    arrays = (
                        block.keys[heads[c:d]], runs[c:d], block.split[heads[c:d]].astype(np.uint8),
                        block.keys[block.second[a:b]] & KEY_MASK, counts[a:b], block.totals[block.second[a:b]],
                    )
                    yield _table([(k, row["block"], *map(pack, arrays))], asked)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        joined = lambda name, kind: np.concatenate([unpack(row[name], kind) for row in rows])
        runs, words = joined("runs", np.int32), joined("words", np.int64)
        firsts, head = np.unique(joined("firsts", np.uint64), return_inverse=True)
        split = np.zeros(len(firsts), bool)
        split[head] = joined("split", np.uint8) > 0
        first = np.repeat(head, runs)
        _, index, inverse = np.unique(firsts[first] * np.uint64(0x9E3779B97F4A7C15) ^ joined("seconds", np.uint64), return_index=True, return_inverse=True)
        totals = np.bincount(inverse, joined("counts", np.int32)).astype(np.int64)
        owner_word, learned = first[index], totals > 0
        chance = kept_counts(words[index], word_discounts) / max(tokens, 1)
        seen = np.bincount(owner_word[learned], chance[learned], len(firsts))
        rare = np.stack([np.bincount(owner_word[totals == c], minlength=len(firsts)) for c in range(1, DISCOUNTED + 1)], axis=1)
        stats = np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[:-1].tolist()
        shared = [{"key": int(firsts[k].view(np.int64)), "rare": rare[k].tolist(), "seen": float(seen[k])} for k in np.flatnonzero(split)]
        out, pair_at, run_at = [], 0, 0
        for k, row in enumerate(rows):
            n = len(unpack(row["runs"], np.int32))
            m = int(runs[run_at : run_at + n].sum())
            own, length, found = head[run_at : run_at + n], runs[run_at : run_at + n], totals[inverse[pair_at : pair_at + m]]
            backs_off = np.add.reduceat(found == 0, np.cumsum(length) - length, dtype=np.int64) > 0
            backing = pack((rare[own] * backs_off[:, None]).ravel()), pack(seen[own] * backs_off)
            out.append((row["owner"], row["block"], pack(found), *backing, None if k else stats, None if k else shared))
            pair_at, run_at = pair_at + m, run_at + n
        return pa.Table.from_batches([_table(out, answered)])

    return blocks.mapInArrow(ask, "owner bigint, block bigint, firsts binary, runs binary, split binary, seconds binary, counts binary, words binary").groupBy(
        "owner"
    ).applyInArrow(
        answer,
        "owner bigint, block bigint, totals binary, rare binary, seen binary, stats array<bigint>, "
        "split array<struct<key: bigint, rare: array<bigint>, seen: double>>",
    )


def _sums(answers: DataFrame, length: int) -> np.ndarray:
    found = answers.filter("stats is not null").agg(*[F.sum(F.col("stats")[k]) for k in range(length)]).first()
    return np.array([x or 0 for x in found], np.int64)


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``held_out``) that aren't held out, and score them all.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that stand in training documents), ``train_tokens``,
    ``base_score`` (add-one unigrams) and ``score``, both log10 probabilities of the whole text. Tokens are the text's words with
    A-Z in lower case, then one end. NULL and empty texts are an end alone; NULL ``held_out`` means learned from.

    A pair seen in training keeps its discounted share of its first word's count. What the discounts free goes to the words never
    seen after that word, in proportion to their unigram probability, so each word's followers sum to one. In the
    unigram model, what is freed goes to one unknown word. Words are told apart by 64-bit hashes. Without training
    documents all scores are those of unknown words.
    """
    folder = new_run_folder(docs.sparkSession, "katz")
    blocks = write_parquet(corpus_blocks(docs), f"{folder}/blocks")
    owners = max(1, 2 * blocks.count())
    words = write_parquet(count_words(blocks, owners), f"{folder}/words")
    *times, types, tokens = _sums(words, DISCOUNTED + 4).tolist()
    word_discounts = katz_discounts(np.array(times, np.float64))
    freed = sum(c * times[c] * (1 - word_discounts[c]) for c in range(1, DISCOUNTED + 1)) / max(tokens, 1)
    # In a corpus without rare words, the unknown word still gets a share, taken from all others.
    unknown = max(freed, 1 / (tokens + 1)) if tokens else 1.0
    to_known = (1 - unknown) / (1 - freed) if tokens else 1.0

    gathered = words.groupBy("block").agg(F.collect_list(F.struct("owner", "totals")).alias("word_answers"))
    informed = blocks.join(gathered, "block")
    pairs = write_parquet(count_pairs(informed, owners, tokens, word_discounts), f"{folder}/pairs")
    pair_discounts = katz_discounts(_sums(pairs, DISCOUNTED + 2).astype(np.float64))
    # A word is split where it has more than one owner's share of all tokens, so these are at most a few for each owner.
    split: dict[int, np.ndarray] = {}
    for row in pairs.select(F.explode("split").alias("s")).groupBy("s.key").agg(
        *[F.sum(F.col("s.rare")[k]) for k in range(DISCOUNTED)], F.sum("s.seen")
    ).collect():
        split[row[0]] = np.array(row[1:], np.float64)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for k, row in enumerate(batch.to_pylist()):
                block = Block(row, owners)
                block.take_words(row["word_answers"])
                block.find_pairs(tokens)
                answers = sorted(row["pair_answers"], key=lambda x: x["owner"])
                joined = lambda name, of: np.concatenate([unpack(x[name], of) for x in answers])
                totals, rare, seen = joined("totals", np.int64), joined("rare", np.int64).reshape(-1, DISCOUNTED), joined("seen", np.float64)
                heads = block.first[block.run_starts]
                rare = rare.astype(np.float64)
                for run in np.flatnonzero(block.split[heads]):
                    whole = split[int(block.keys[heads[run]].view(np.int64))]
                    rare[run], seen[run] = whole[:-1], whole[-1]
                chance = np.where(block.totals > 0, kept_counts(block.totals, word_discounts) / max(tokens, 1) * to_known, unknown)
                followed = np.maximum(block.followed[heads], 1)
                free = (rare * (np.arange(1, DISCOUNTED + 1) * (1 - pair_discounts[1:]))).sum(1) / followed
                backoff = np.where(block.followed[heads] > 0, np.maximum(free, 1e-12) / (1 - seen * to_known), 1.0)
                run_of_pair = np.repeat(np.arange(len(heads)), np.diff(np.r_[block.run_starts, len(block.first)]))
                pair = np.where(
                    totals > 0, kept_counts(totals, pair_discounts) / followed[run_of_pair], backoff[run_of_pair] * chance[block.second]
                )
                doc = np.repeat(np.arange(len(block.sizes)), block.sizes)
                sums = lambda values: np.bincount(doc, values, len(block.sizes))
                known = block.totals[block.tokens]
                columns = [
                    batch["doc_ids"][k].values, pa.array(unpack(row["held_out"], np.uint8) > 0), pa.array(block.sizes.astype(np.int64)),
                    pa.array(sums(known > 0).astype(np.int64)), pa.array(np.full(len(block.sizes), tokens)),
                    pa.array(sums(np.log10((known + 1) / (tokens + types + 1)))), pa.array(sums(np.log10(pair)[block.pair_of_token])),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    answers = pairs.groupBy("block").agg(F.collect_list(F.struct("owner", "totals", "rare", "seen")).alias("pair_answers"))
    return informed.join(answers, "block").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def document_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of their id, is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))
