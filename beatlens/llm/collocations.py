"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Phrases are counted in two passes over blocks of the corpus. The first counts words, pairs and triples of neighbours by their
hashes and tells each block which of its own are frequent in the whole corpus. A pair's row also names the word after it, so a
block has one row for each of its triples, however many pairs are frequent. Only stretches of frequent triples can hold a longer
frequent phrase, so the second pass indexes these alone, enumerates their phrases, and sums the counts of all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.llm.phrase_index import PhraseIndex
from beatlens.llm.texts import read_table
from beatlens.sources.storage import new_run_folder, write_parquet

LONGEST = 5
LEAST_COUNT = 100
BLOCK_WORDS = 2_000_000
BATCH_ROWS = 100_000
NO_LANGUAGE = "und"
# Phrases don't reach over these; the mark that replaces them is a byte that UTF-8 never has.
BREAKS = b".,;:!?\n\v\f\r"
BREAK = b"\xff"
TO_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
PHRASE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# The low bits of a key tell the third word of a triple, the others its pair. Keys that collide only let in phrases to be counted.
THIRD_BITS = 16


class Numbers(dict):
    """Numbers words in the order in which they appear; the break between pieces is 0."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def phrase_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (``lang``, ``text``) as blocks of one language: ``tokens`` (word numbers), their ``words`` and ``n_words``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: dict[str, tuple[Numbers, list[np.ndarray]]] = {}
        sizes: dict[str, int] = {}

        def flush(lang: str) -> pa.RecordBatch:
            nonlocal block
            numbers, parts = held.pop(lang)
            sizes.pop(lang)
            tokens = np.concatenate([np.zeros(1, np.int32), *parts])
            row = [block], [lang], [int(np.count_nonzero(tokens))], [tokens.tobytes()], [b" ".join(list(numbers)[1:])]
            block += 1
            kinds = pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(row, kinds)], ["block", "lang", "n_words", "tokens", "words"])

        for batch in rows:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = (text.as_py() or b"").lower().translate(TO_BREAK).replace(BREAK, b" \xff ").split()
                numbers, parts = held.setdefault(lang, (Numbers(), []))
                parts.append(np.fromiter(map(numbers.__getitem__, [*words, BREAK]), np.int32, len(words) + 1))
                sizes[lang] = sizes.get(lang, 0) + len(words) + 1
                if sizes[lang] >= BLOCK_WORDS or sum(sizes.values()) >= 2 * BLOCK_WORDS:
                    yield flush(max(sizes, key=sizes.get))
        while held:
            yield flush(next(iter(held)))

    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(batches, "block bigint, lang string, n_words bigint, tokens binary, words binary")


class Block:
    """A block's tokens, and keys that name its words, pairs and triples of neighbours in all blocks of its language."""

    def __init__(self, row: dict):
        self.lang, self.tokens = row["lang"], np.frombuffer(row["tokens"], np.int32)
        self.words = [BREAK, *row["words"].split(b" ")]
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, self.words)), np.uint64)
        self.hashes = hashes ^ np.uint64(xxhash.xxh64_intdigest(self.lang))
        self.word_keys = pair_of(self.hashes)
        self.counts = np.bincount(self.tokens, minlength=len(self.words))
        self.counts[0] = 0

    def triples(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair stands, and its key with the word or break after it."""
        at = np.flatnonzero((self.tokens[:-1] > 0) & (self.tokens[1:] > 0)).astype(np.int32)
        keys = np.empty(len(at), np.uint64)
        for k in range(0, len(at), BATCH_ROWS):  # a slice at a time, since each step makes an array
            first, second, third = (self.hashes[self.tokens[at[k : k + BATCH_ROWS] + n]] for n in range(3))
            mixed = (first * PHRASE_FACTOR) ^ second
            keys[k : k + BATCH_ROWS] = pair_of((mixed ^ (mixed >> 29)) * PHRASE_FACTOR) | (third >> (64 - THIRD_BITS))
        return at, keys

    def pairs(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs that stand there, and how often each does."""
        pair, times = np.unique(self.tokens[at].astype(np.int64) * len(self.words) + self.tokens[at + 1], return_counts=True)
        return np.stack(np.divmod(pair, len(self.words)), axis=1), times


def pair_of(keys: np.ndarray) -> np.ndarray:
    return keys >> THIRD_BITS << THIRD_BITS


def among(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which ``keys`` are in ``wanted``, which is sorted."""
    if not len(wanted):
        return np.zeros(len(keys), bool)
    return wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys


def _rows(blocks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in blocks for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())


def _frequent(found: DataFrame, least_count: int, n_blocks: int) -> DataFrame:
    """For each ``block`` a ``key`` of every word and pair that all blocks together hold often enough, and of every such ``triple``."""
    pair = F.shiftright("key", THIRD_BITS)
    # As many parts as blocks: a task sorts about one block's rows, however large the corpus. Dealt by an expression, so that
    # the pair isn't shuffled beside the key that holds it.
    pairs = found.repartition(max(n_blocks, 1), pair).withColumn("pair", pair)
    known = pairs.withColumn("total", F.sum("times").over(Window.partitionBy("pair"))).filter(F.col("total") >= least_count)
    known = known.withColumn("triple", F.sum("times").over(Window.partitionBy("pair", "key")) >= least_count)
    return known.filter("first or triple").select("block", "key", "triple")


def _block_by_block(texts: DataFrame, keys: DataFrame) -> PandasCogroupedOps:
    """Each block with its frequent keys, for functions that hold one block at a time."""
    return texts.groupBy("block").cogroup(keys.groupBy("block"))


def _count_triples(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``times`` of every word and of every pair with what follows it; ``first`` marks one row of each word and pair."""
    for row in _rows(blocks):
        block = Block(row)
        word, (triples, times) = np.flatnonzero(block.counts), np.unique(block.triples()[1], return_counts=True)
        for keys, counts in (block.word_keys[word], block.counts[word]), (triples, times):
            pairs = pair_of(keys)
            first = np.r_[True, pairs[1:] != pairs[:-1]] if keys is triples else np.ones(len(keys), bool)
            for k in range(0, len(keys), BATCH_ROWS):
                part = slice(k, k + BATCH_ROWS)
                columns = np.full(len(keys[part]), row["block"]), keys[part].view(np.int64), first[part], counts[part].astype(np.int64)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["block", "key", "first", "times"])


def phrase_counts(docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """How often phrases of up to ``longest`` words occur in each language, and how many words each language has.

    The first table has ``lang``, ``phrase`` (words joined by a space), ``length`` and ``times`` of all that occur at least
    ``least_count`` times, single words included; the second ``lang`` and ``n``. A-Z count as lower case.
    """
    folder = new_run_folder(docs.sparkSession, "phrases")
    blocks = write_parquet(phrase_blocks(docs), f"{folder}/blocks")

    def count(texts: pa.Table, keys: pa.Table) -> pa.Table:
        block = Block({name: texts[name][0].as_py() for name in texts.column_names})
        own = keys["key"].to_numpy().view(np.uint64)
        frequent, frequent_triples = np.sort(pair_of(own)), np.sort(own[keys["triple"].to_numpy()])
        word = np.flatnonzero(block.counts)
        word = word[among(block.word_keys[word], frequent)]
        at, triples = block.triples()
        known = among(pair_of(triples), frequent)
        at, triples = at[known], triples[known]
        tables = [(word[:, None], block.counts[word]), block.pairs(at)]
        at = at[(block.tokens[at + 2] > 0) & among(triples, frequent_triples)]
        if len(at):
            # Neighbouring triples make a stretch, which ends two words after its last one begins; a 0 follows.
            last = np.r_[np.diff(at) > 1, True]
            lengths = np.where(last, 4, 1)
            offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            text = np.where(offset < 3, np.r_[block.tokens, 0, 0][np.repeat(at, lengths) + offset], 0)
            tables += [(found.letters, found.counts) for found in PhraseIndex(np.r_[0, text], longest).phrases()][1:]
        counted = []
        for letters, times in tables:
            phrases = pa.array([b" ".join([block.words[k] for k in own]) for own in letters.tolist()], pa.binary())
            length = pa.array(np.full(len(times), letters.shape[1], np.int32))
            columns = [pa.array([block.lang] * len(times), pa.string()), phrases, length, pa.array(times.astype(np.int64))]
            counted.append(pa.table(columns, ["lang", "phrase", "length", "times"]))
        return pa.concat_tables(counted)

    texts = blocks.select("block", "lang", "tokens", "words")
    counted = texts.mapInArrow(_count_triples, "block bigint, key bigint, first boolean, times bigint")
    frequent = write_parquet(_frequent(counted, least_count, blocks.count()), f"{folder}/frequent")
    found = _block_by_block(texts, frequent).applyInArrow(count, "lang string, phrase binary, length int, times bigint")
    totals = found.groupBy("lang", "phrase", "length").agg(F.sum("times").alias("times")).filter(F.col("times") >= least_count)
    totals = totals.withColumn("phrase", F.col("phrase").cast("string"))
    return write_parquet(totals, f"{folder}/counts"), blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))


def collocations(docs: DataFrame, top: int = 2000, least_count: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of two words or more of each language in ``docs`` (``lang``, ``text``), best first.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (how often it occurs), ``l`` and ``r`` (how often the two parts of its weakest
    cut do), ``n`` (all words of the language) and ``score``, 1000 times how much more often the parts stand together than by
    chance, rounded down. Of equally weak cuts the first counts. A phrase that only occurs within one longer phrase is
    left out for it. Equal scores are ranked by ``a``, then by the phrase's UTF-8 bytes.

    Phrases don't reach over punctuation or line ends. NULL texts are empty, NULL languages are ``und``; repeated rows count each
    time, and an empty table gives an empty result.
    """
    counts, sizes = phrase_counts(docs, least_count, longest)
    words = F.split("phrase", " ")
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    phrases = counts.filter("length > 1").withColumn("words", words)
    within = phrases.filter("length > 2").select(
        "lang", F.explode(F.array(joined(F.lit(1), F.col("length") - 1), joined(F.lit(2), F.col("length") - 1))).alias("phrase"), "times"
    )
    longer = within.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    whole = phrases.join(longer, ["lang", "phrase"], "left").filter("longer is null or longer < times")

    part = lambda name, times: counts.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    cuts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", F.col("times").alias("a"), "cut", joined(F.lit(1), F.col("cut")).alias("head"),
        joined(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("tail"),
    )
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(sizes, "lang")
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    cuts = cuts.withColumn("above", exact("a") * exact("n") * 1000).withColumn("below", exact("l") * exact("r"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("weak"))
    order = Window.partitionBy("lang").orderBy(F.desc("weak.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weak.l", "weak.r", "n", "weak.score")


def document_collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
