"""SimHash near-duplicates, found by a self-join of a binary trie of the fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.llm.texts import read_table
from beatlens.operators.components import connected_components
from beatlens.sources.storage import new_run_folder, write_parquet

HASH_SEED = 42
BITS = 64
LOW_BITS = 48
LOW_MASK = np.uint64((1 << LOW_BITS) - 1)
# Cells up to this many fingerprints are joined by one task.
CELL_ROWS = 50_000
# Node pairs worked on at once; more wait on a stack.
FRONTIER_PAIRS = 1 << 19


def text_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The text's 64-bit SimHash: a bit is set if it is set in over half of the hashes of its word shingles.

    A-Z are lower-cased. A text of fewer words is one shingle; a text without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, zip(*runs)), repeat(HASH_SEED)))
    counts = np.zeros(BITS, np.int64)
    n = len(hashes) // 8
    for at in range(0, n, 8192):
        part = np.frombuffer(hashes, np.uint8, min(8192, n - at) * 8, at * 8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def document_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the 64 bits) of every row; NULL text has no words."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = (text_fingerprint(text.as_py() or b"", shingle_words) for text in batch["text"])
            bits = np.fromiter(found, np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        batches, f"doc_id {kind}, fingerprint bigint"
    )


def trie_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``values`` that differ in at most ``max_bits`` of their low 48 bits.

    ``values`` are sorted and distinct; their high bits number the cells, and only values of one
    cell are paired. A trie node is the run of values that share its bits. Starting from each cell's root paired
    with itself, every step goes to the pairs of children, adds an error where they took different branches, and drops
    pairs with too many errors. Small pairs are compared value by value.
    """
    cells = np.flatnonzero(np.r_[True, np.diff(values >> np.uint64(LOW_BITS)) > 0]) if len(values) else np.empty(0, np.int64)
    ends = np.r_[cells[1:], len(values)].astype(np.int64)
    # a pair: first node's start and end, second node's start and end, errors so far, next bit
    stack = [(np.stack([cells, ends, cells, ends, np.zeros_like(cells)]).astype(np.int64), LOW_BITS - 1)]
    while stack:
        pairs, bit = stack.pop()
        if pairs.shape[1] > FRONTIER_PAIRS:
            half = pairs.shape[1] // 2
            stack += [(pairs[:, :half], bit), (pairs[:, half:], bit)]
            continue
        a, a_end, b, b_end, errors = pairs
        sizes = (a_end - a) * (b_end - b)
        small = (sizes <= 16) | (bit < 0)
        if small.any():
            first, width, second = a[small], (b_end - b)[small], b[small]
            owner = np.repeat(np.arange(len(first)), sizes[small])
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[small]) - sizes[small], sizes[small])
            i, k = first[owner] + place // width[owner], second[owner] + place % width[owner]
            near = (i < k) & (np.bitwise_count((values[i] ^ values[k]) & LOW_MASK) <= max_bits)
            yield i[near], k[near]
            pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        a, a_end, b, b_end, errors = pairs
        one, above = np.uint64(1 << bit), ~np.uint64((1 << (bit + 1)) - 1)
        a_cut = np.clip(np.searchsorted(values, (values[a] & above) | one), a, a_end)
        b_cut = np.clip(np.searchsorted(values, (values[b] & above) | one), b, b_end)
        twin = a == b
        crossed = ~twin
        children = np.concatenate([
            np.stack([a, a_cut, b, b_cut, errors]),
            np.stack([a_cut, a_end, b_cut, b_end, errors]),
            np.stack([a, a_cut, b_cut, b_end, errors + 1]),
            np.stack([a_cut, a_end, b, b_cut, errors + 1])[:, crossed],
        ], axis=1)
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        stack.append((children[:, keep], bit - 1))


def _forest(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` nodes the lowest node that the links tie it to."""
    parent = np.arange(n)
    for a, b in links:
        while True:
            a, b = parent[a], parent[b]
            apart = a != b
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
    return parent


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` (up to 3) of each other, directly or by others.

    ``fingerprints`` has distinct longs ``fingerprint`` in a written table.

    Two fingerprints that differ in at most 3 bits agree in one of their four
    quarters. So the trie is walked four times, each time with another quarter on
    top, where no error is allowed; that makes every quarter's value a cell that one task can join. A
    cell of over ``CELL_ROWS`` is split at the next levels: a fingerprint goes to
    the cell of each pair of nodes that holds it and is within the error budget. A
    cell returns a tree per group of near fingerprints, never all of its pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    bits = F.col("fingerprint")
    turned = [
        F.struct(F.lit(turn).alias("turn"), (bits if not turn else F.shiftleft(bits, 16 * turn).bitwiseOR(F.shiftrightunsigned(bits, BITS - 16 * turn))).alias("value"))
        for turn in range(4)
    ]
    rows = fingerprints.select(F.explode(F.array(*turned)).alias("r")).select("r.*")
    cell = (F.col("turn") * (1 << 16) + F.shiftrightunsigned("value", LOW_BITS)).cast("long")
    rows = rows.select("turn", "value", cell.alias("cell"))
    sizes = rows.groupBy("cell").count()
    largest = sizes.agg(F.max("count")).first()[0] or 0
    if largest > CELL_ROWS:
        levels = min(20, int(largest // CELL_ROWS).bit_length())
        near = [0, *(sum(1 << i for i in own) for n in range(1, max_bits + 1) for own in combinations(range(levels), n))]
        node = F.shiftrightunsigned("value", LOW_BITS - levels).bitwiseAND(F.lit((1 << levels) - 1))
        pair = F.transform(
            F.lit(near),
            lambda x: F.shiftleft(F.least(node, node.bitwiseXOR(x)), levels).bitwiseOR(F.greatest(node, node.bitwiseXOR(x))) + 1,
        )
        hot = sizes.filter(F.col("count") > CELL_ROWS).select("cell", F.lit(True).alias("hot"))
        rows = rows.join(hot, "cell", "left").select(
            "turn", "value", "cell", F.explode(F.when(F.col("hot"), pair).otherwise(F.array(F.lit(0).cast("long")))).alias("pair")
        )
    else:
        rows = rows.withColumn("pair", F.lit(0).cast("long"))

    def joined(turns: np.ndarray, values: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
        packed = (cells.astype(np.uint64) << np.uint64(LOW_BITS)) | (values & LOW_MASK)
        order = np.argsort(packed, kind="stable")
        root = _forest(len(packed), trie_links(packed[order], max_bits))
        back = (np.uint64(16) * turns[order]).astype(np.uint64)
        values = values[order]
        whole = np.where(back == 0, values, (values >> back) | (values << ((np.uint64(BITS) - back) % np.uint64(BITS))))
        tied = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(whole[tied].view(np.int64)), pa.array(whole[root[tied]].view(np.int64))], ["a", "b"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush(whole_cells_only: bool) -> Iterator[pa.RecordBatch]:
            turn, value, cell, pair = (np.concatenate(x) for x in zip(*held))
            starts = np.flatnonzero(np.r_[True, (np.diff(cell) != 0) | (np.diff(pair) != 0)])
            end = starts[-1] if whole_cells_only else len(cell)
            number = np.cumsum(np.isin(np.arange(len(cell)), starts)) - 1
            for low in range(0, int(number[end - 1]) + 1 if end else 0, 1 << 16):
                own = slice(*np.searchsorted(number[:end], [low, low + (1 << 16)]))
                yield joined(turn[own].astype(np.uint64), value[own].view(np.uint64), number[own] - low)
            held[:] = [tuple(x[end:] for x in (turn, value, cell, pair))]

        for batch in parts:
            if batch.num_rows:
                held.append(tuple(batch[name].to_numpy(zero_copy_only=False) for name in ("turn", "value", "cell", "pair")))
                if sum(len(x[0]) for x in held) > 4 * CELL_ROWS:
                    yield from flush(whole_cells_only=True)
        if held:
            yield from flush(whole_cells_only=False)

    return (
        rows.repartition("cell", "pair")
        .sortWithinPartitions("cell", "pair")
        .mapInArrow(batches, "a bigint, b bigint")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``max_bits``;
    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included.
    Copies share a fingerprint and are joined as one. NULL, empty and blank texts have the fingerprint 0, which
    links like any other. A row without ``doc_id`` belongs to its component but never names it; a component of
    such rows alone has a NULL ``component_id``.
    """
    folder = new_run_folder(docs.sparkSession, "simhash")
    marked = write_parquet(document_fingerprints(docs, shingle_words), f"{folder}/documents")
    distinct = write_parquet(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, up to three differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
