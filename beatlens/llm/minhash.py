"""MinHash near-duplicates, found by a multi-index Hamming join of b-bit signatures and confirmed on full shingle sets.

A signature has a slot for each hash function, with the low bits of the least hash of a text's shingles. Two texts
agree in a slot with a chance equal to the Jaccard similarity of their sets. Signatures are cut into chunks: if two
differ in fewer than twice as many slots as there are chunks, some chunk has at most one slot that differs. So a text is filed
under every chunk with each slot left out in turn, and all such pairs meet under a common key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.llm.texts import read_table
from beatlens.operators.components import connected_components
from beatlens.sources.storage import new_run_folder, write_parquet

CHUNKS = 10
CHUNK_SLOTS = 5
SLOT_BITS = 16
SHINGLE_WORDS = 2
LEAST_PERCENT = 80
# Shingles hashed at once, which bounds the memory for a very long text.
BLOCK_SHINGLES = 1 << 14
# A set's outline has a bit for each part of the hash range, set where an odd number of its shingles lies.
OUTLINE_LONGS = 16
# Size of the bitmap that tells tasks which documents to compare in full: 2 MB.
MARK_BITS = 24

_random = np.random.default_rng(42)
MASKS = _random.integers(0, 1 << 63, CHUNKS * CHUNK_SLOTS, np.uint64)
FACTORS = _random.integers(0, 1 << 63, CHUNKS * CHUNK_SLOTS, np.uint64) * np.uint64(2) + np.uint64(1)
WORD_FACTORS = _random.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly over all 64-bit numbers, different ones to different ones."""
    for factor in (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)):
        values = (values ^ (values >> np.uint64(33))) * factor
    return values ^ (values >> np.uint64(33))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles of two words, A-Z in lower case; a single word is one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    word = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words, repeat(0))), np.uint64)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    hashes = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        hashes = mixed(hashes + word[k : k + n] * WORD_FACTORS[k])
    return np.unique(hashes)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low ``SLOT_BITS`` bits of the least hash of a set under each hash function."""
    least = np.full(len(MASKS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), BLOCK_SHINGLES):
        hashes = (shingles[at : at + BLOCK_SHINGLES] ^ MASKS[:, None]) * FACTORS[:, None]
        least = np.minimum(least, hashes.min(1))
    return mixed(least) & np.uint64((1 << SLOT_BITS) - 1)


def chunk_keys(slots: np.ndarray) -> np.ndarray:
    """The keys of each row's signature: every chunk with each of its slots left out."""
    chunks = slots.reshape(-1, CHUNKS, CHUNK_SLOTS)
    number = np.arange(CHUNKS * CHUNK_SLOTS, dtype=np.uint64).reshape(CHUNKS, CHUNK_SLOTS)
    others = np.stack([np.delete(chunks, k, axis=2) for k in range(CHUNK_SLOTS)], axis=2)
    whole = (others << (np.arange(CHUNK_SLOTS - 1, dtype=np.uint64) * np.uint64(SLOT_BITS))).sum(3, dtype=np.uint64)
    return mixed(whole + mixed(number)).reshape(len(chunks), -1)


def outline(shingles: np.ndarray) -> np.ndarray:
    """A small picture of a set: two outlines never differ in more bits than their sets differ in shingles."""
    parts = 64 * OUTLINE_LONGS
    counts = np.bincount((shingles % np.uint64(parts)).astype(np.int64), minlength=parts)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def set_hash(shingles: np.ndarray) -> int:
    """What names a set, equal for equal sets; 0 for the empty one."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) if len(shingles) else 0


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)))


def document_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (a hash of the set), ``n`` (its shingles), ``slots`` and ``outline`` of every row's text.

    NULL and blank texts have an empty set and the node 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            nodes, sizes, slots, outlines = [], [], [], []
            for text in batch["text"]:
                own = shingle_set(text.as_py() or b"")
                nodes.append(set_hash(own))
                sizes.append(len(own))
                slots.append(signature(own).astype(np.uint16).tobytes())
                outlines.append(outline(own))
            columns = pa.array(np.array(nodes, np.uint64).view(np.int64)), pa.array(sizes, pa.int64()), pa.array(slots, pa.binary()), _lists(outlines)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "node", "n", "slots", "outline"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        batches, f"doc_id {kind}, node bigint, n bigint, slots binary, outline array<bigint>"
    )


def filed_sets(sets: DataFrame) -> DataFrame:
    """``key`` and ``node``: every set under each of its signature's keys."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            slots = np.frombuffer(b"".join(batch["slots"].to_pylist()), np.uint16).astype(np.uint64).reshape(batch.num_rows, -1)
            keys, nodes = chunk_keys(slots), batch["node"].to_numpy()
            columns = [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(nodes, keys.shape[1]))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "node"])

    return sets.select("node", "slots").mapInArrow(batches, "key bigint, node bigint")


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the documents in ``ids`` (``doc_id``), and of a few others.

    The ids are marked in a bitmap of a fixed size, so that each task can pick its own documents and no text is
    shuffled. Documents that share a mark with one of them come along.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MARK_BITS))
    bits = np.zeros(1 << MARK_BITS >> 3, np.uint8)
    parts = ids.select(mark.alias("mark")).groupBy(F.shiftright("mark", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("mark") % (1 << 15)))
    for part, own in parts.collect():
        bits[part << 12 : (part + 1) << 12] = np.frombuffer(own, np.uint8)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            marks = batch["mark"].to_numpy()
            wanted = np.flatnonzero(bits[marks >> 3] >> (marks & 7).astype(np.uint8) & 1)
            sets = [shingle_set(batch["text"][int(k)].as_py() or b"") for k in wanted]
            nodes = pa.array(np.array(list(map(set_hash, sets)), np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([nodes, _lists(sets)], ["node", "shingles"])

    return docs.select(mark.alias("mark"), F.col("text").cast("binary").alias("text")).mapInArrow(batches, "node bigint, shingles array<bigint>")


def _may_reach(n: Column, other: Column, least_percent: int) -> Column:
    """Whether sets of these sizes can be so similar: the smaller one may lie in the larger one."""
    return 100 * F.least(n, other) >= least_percent * F.greatest(n, other)


def _outlines_near(least_percent: int) -> Column:
    """False only for sets that can't be so similar, by the bits in which ``outline`` and ``other_outline`` differ."""
    apart = sum(F.bit_count(F.get("outline", k).bitwiseXOR(F.get("other_outline", k))) for k in range(OUTLINE_LONGS))
    return (100 + least_percent) * apart <= (100 - least_percent) * (F.col("n") + F.col("other_n"))


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, least_percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of nodes whose full sets have at least this percentage of all their shingles in common."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    own = _full_sets(docs, sets.join(needed, "node").select("doc_id")).groupBy("node").agg(F.first("shingles").alias("shingles"))
    own = write_parquet(own, new_run_folder(pairs.sparkSession, "minhash-sets"))
    both = pairs.join(own.toDF("a", "a_set"), "a").join(own.toDF("b", "b_set"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.filter(100 * common >= least_percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of two-word shingles have at least ``least_percent`` of their union in common;
    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included. NULL and blank texts are linked with
    nothing, each is a component of its own. A row without ``doc_id`` belongs to its component but never names it.

    Texts with equal sets are joined as one. What shares a key is linked in two rounds, since a group of
    near copies has far more pairs than its components need:

    1. under each key, every set is compared with the most central one, whose keys are shared most: of texts edited from
       one original, that is a text close to it;
    2. of the sets still apart, those outside a key's largest component are compared with all others under the key, first by
       their outlines.
    """
    folder = new_run_folder(docs.sparkSession, "minhash")
    marked = write_parquet(document_signatures(docs), f"{folder}/documents")
    filled = marked.filter("n > 0")
    own = [F.first(name).alias(name) for name in ("n", "slots", "outline")]
    sets = write_parquet(filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), *own), f"{folder}/sets")
    filed = filed_sets(sets)
    crowded = filed.groupBy("key").agg(F.count("*").alias("rows")).filter("rows > 1")
    shared = write_parquet(filed.join(crowded, "key").join(sets.select("node", "n"), "node"), f"{folder}/shared")
    weighed = shared.join(shared.groupBy("node").agg(F.sum("rows").alias("weight")), "node")
    central = weighed.groupBy("key").agg(F.max(F.struct("weight", "node", "n")).alias("hub")).select("key", "hub.node", "hub.n").toDF("key", "hub", "hub_n")
    met = shared.join(central, "key").filter((F.col("node") != F.col("hub")) & _may_reach(F.col("n"), F.col("hub_n"), least_percent))
    first = met.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
    first = write_parquet(first, f"{folder}/first-pairs")
    links = write_parquet(confirmed(first, sets, docs, least_percent), f"{folder}/first-links")

    roots = connected_components(links)
    placed = shared.join(roots, "node", "left").select("key", "node", "n", F.coalesce("root", "node").alias("root"))
    largest = placed.groupBy("key", "root").agg(F.count("*").alias("rows")).groupBy("key").agg(
        F.max(F.struct("rows", "root")).alias("top"), F.count("*").alias("roots")
    )
    apart = placed.join(largest.filter("roots > 1").select("key", "top.root").toDF("key", "top"), "key")
    apart = write_parquet(apart.join(sets.select("node", "outline"), "node"), f"{folder}/apart")
    others = apart.select("key", *[F.col(name).alias(f"other_{name}") for name in ("node", "n", "root", "outline")])
    met = apart.filter("root <> top").join(others, "key").filter((F.col("root") != F.col("other_root")) & _outlines_near(least_percent))
    second = met.select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")).distinct()
    second = write_parquet(second.join(first, ["a", "b"], "left_anti"), f"{folder}/second-pairs")
    links = links.union(write_parquet(confirmed(second, sets, docs, least_percent), f"{folder}/second-links"))

    rooted = sets.select("node", "doc_id").join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("node", "component_id")
    linked = filled.select("doc_id", "n", "node").join(named, "node").select("doc_id", "n", "component_id")
    alone = marked.filter("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("n", "n_shingles")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, and which document of each group stays."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
