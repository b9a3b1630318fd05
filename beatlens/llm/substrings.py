"""Removing passages that stand earlier in the corpus, found by FM-indexes over shards of it."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatlens.llm.fm_index import FMIndex
from beatlens.llm.texts import read_table
from beatlens.sources.storage import new_run_folder, write_parquet

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
# Windows of an anchor that stands at more places are dealt out one by one.
COMMON_ANCHOR = 2_000
INDEX_WORDS = 500_000
# Documents whose equal stretches are combined before they are sent to shards; bounds a task's memory.
COMBINED_ROWS = 2_000
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)
WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")


def anchors(words: list[bytes], window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``words`` the hash of its anchor and the anchor's position.

    The anchor is the run of five words with the lowest hash, the first of equals:
    equal windows have equal anchors at the same place, and neighbouring windows mostly share theirs.
    """
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    word = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words, repeat(0))), np.uint64)
    n = len(words) - ANCHOR_WORDS + 1
    gram = np.zeros(n, np.uint64)
    for k, factor in enumerate(MULTIPLIERS):
        gram += word[k : k + n] * factor
        gram ^= gram >> np.uint64(29)
    at = np.lib.stride_tricks.sliding_window_view(gram, window - ANCHOR_WORDS + 1).argmin(1)
    at += np.arange(len(at))
    return gram[at], at


def _stretches(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end of each run of equal values."""
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else np.empty(0, np.int64)
    return first, np.r_[first[1:], len(at)].astype(np.int64)


def _first_of_equals(doc: np.ndarray, first: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the earliest of each group of equal stretches, in their order, and of those that repeat one."""
    order = np.lexsort((first, doc))
    distinct: dict[bytes, int] = {}
    origin = np.fromiter((distinct.setdefault(words[k], k) for k in order), np.int64, len(order))
    elsewhere = (doc[order] != doc[origin]) | (first[order] != first[origin])
    return order[origin == order], order[elsewhere]


def repeated_anchors(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and ``anchors``: of each document those of its windows that stand at more than one place, and whether they are common."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            owner, found, counts = [], [], []
            for k, text in enumerate(batch["text"]):
                value, at = anchors((text.as_py() or b"").split(), window)
                value, count = np.unique(value[_stretches(at)[0]], return_counts=True)
                owner.append(np.full(len(value), k))
                found.append(value)
                counts.append(count)
            if owner:
                columns = [batch["doc_id"].take(pa.array(np.concatenate(owner))), pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(counts).astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.mapInArrow(batches, f"doc_id {kind}, anchor bigint, times bigint")
    found = write_parquet(found, new_run_folder(docs.sparkSession, "anchors"))
    repeated = found.groupBy("anchor").agg(F.sum("times").alias("n")).filter("n > 1")
    common = F.struct("anchor", (F.col("n") > COMMON_ANCHOR).alias("common"))
    return found.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_list(common).alias("anchors"))


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``first``, ``end``: runs of words inside windows that also start earlier in ``docs``.

    Earlier means a smaller ``doc_id``, or an earlier word of the same document.
    ``docs`` has ``doc_id`` and ``text`` as bytes.

    1. Each document's anchors are counted; only windows whose anchor stands at
       two places or more can repeat.
    2. Stretches of windows with one anchor go to that anchor's shard, so equal windows meet there. Equal
       stretches met on the way are combined, and the windows of very common anchors are dealt
       out singly by their content: no phrase can fill a shard.
    3. Shards are worked through in blocks of about ``INDEX_WORDS`` words. A block's distinct stretches are indexed, then
       streamed through backward search, which finds each window's earliest occurrence.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = f"doc_id {kind}, first bigint, end bigint"

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(k, COMBINED_ROWS) for batch in rows for k in range(0, batch.num_rows, COMBINED_ROWS)):
            best: dict[bytes, tuple[int, int, int]] = {}
            out: list[tuple[int, int, int, int, bytes | None]] = []
            ids = batch["doc_id"].to_pylist()
            for k, (text, known) in enumerate(zip(batch["text"], batch["anchors"])):
                words = (text.as_py() or b"").split()
                value, at = anchors(words, window)
                wanted = {x["anchor"]: x["common"] for x in known.as_py()}
                signed = value.view(np.int64)
                for first, end in zip(*(x.tolist() for x in _stretches(at))):
                    anchor = int(signed[first])
                    if anchor not in wanted:
                        continue
                    pieces = [(i, i + 1) for i in range(first, end)] if wanted[anchor] else [(first, end)]
                    for low, high in pieces:
                        content = b" ".join(words[low : high + window - 1])
                        shard = xxhash.xxh64_intdigest(content) >> 1 if wanted[anchor] else anchor
                        now, was = (k, low, shard), best.get(content)
                        if was is None:
                            best[content] = now
                            continue
                        if (ids[k], low) < (ids[was[0]], was[1]):
                            best[content], now = now, was
                        if (ids[now[0]], now[1]) != (ids[best[content][0]], best[content][1]):
                            out.append((now[0], now[1], now[1] + high - low + window - 1, now[2] ^ now[0] ^ now[1], None))
            out += [(k, low, 0, shard, content) for content, (k, low, shard) in best.items()]
            if out:
                owner, first, end, shard, content = zip(*out)
                columns = [batch["doc_id"].take(pa.array(owner, pa.int64())), *(pa.array(x, pa.int64()) for x in (first, end, shard)), pa.array(content, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "end", "shard", "words"])

    def search(ids: pa.Array, first: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner (a position in ``ids``), first word and end of the repeated runs of a block's stretches."""
        _, doc = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)
        kept, again = _first_of_equals(doc, first, words)
        numbers: dict[bytes, int] = {}
        split = [words[k].split(b" ") for k in kept]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        text = np.fromiter((numbers.setdefault(w, len(numbers)) for own in split for w in [*own, None]), np.int64, int(lengths.sum()) + len(split))
        starts = np.cumsum(lengths + 1) - lengths - 1
        owner = np.repeat(np.arange(len(kept)), lengths + 1)
        offset = np.arange(len(text)) - starts[owner]
        place = (doc[kept][owner].astype(np.int64) << 32) + first[kept][owner] + offset
        at = np.flatnonzero(offset + window <= lengths[owner])
        hit = at[FMIndex(text, window).earliest(at, place) < place[at]]
        low, high = _stretches(hit - np.arange(len(hit)))
        run_first, run_last = hit[low], hit[high - 1] if len(hit) else hit
        own = owner[run_first]
        begin = first[kept][own] + offset[run_first]
        ends = first[again] + np.fromiter((words[k].count(b" ") + 1 for k in again), np.int64, len(again))
        return np.r_[kept[own], again], np.r_[begin, first[again]], np.r_[begin + run_last - run_first + window, ends]

    def find(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, limit = 0, INDEX_WORDS

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            shard = table["shard"].to_numpy()
            end = len(shard) if last else int(np.searchsorted(shard, shard[-1]))
            held[:] = table.slice(end).to_batches()
            if not end:
                # One shard fills the block: of its equal stretches only the earliest is held on to.
                _, doc = np.unique(table["doc_id"].to_numpy(), return_inverse=True)
                first, words = table["first"].to_numpy(), table["words"].to_pylist()
                kept, again = _first_of_equals(doc, first, words)
                held[:] = table.take(pa.array(kept)).to_batches()
                ends = first[again] + np.fromiter((words[k].count(b" ") + 1 for k in again), np.int64, len(again))
                ids = table["doc_id"].combine_chunks().take(pa.array(again))
                yield pa.RecordBatch.from_arrays([ids, pa.array(first[again]), pa.array(ends)], ["doc_id", "first", "end"])
            else:
                block = table.slice(0, end).combine_chunks()
                ids = block["doc_id"].combine_chunks()
                owner, first, stop = search(ids, block["first"].to_numpy(), block["words"].to_pylist())
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(first), pa.array(stop)], ["doc_id", "first", "end"])

        for batch in rows:
            done = pc.is_null(batch["words"])
            known = batch.filter(done)
            if known.num_rows:
                yield pa.RecordBatch.from_arrays([known[name] for name in ("doc_id", "first", "end")], ["doc_id", "first", "end"])
            batch = batch.filter(pc.invert(done))
            for low in range(0, batch.num_rows, 2_000):
                held.append(batch.slice(low, 2_000))
                size += held[-1].num_rows * (window + 6)
                if size >= limit:
                    yield from flush(last=False)
                    size = sum(x.num_rows for x in held) * (window + 6)
                    limit = max(INDEX_WORDS, 2 * size)
        if held:
            yield from flush(last=True)

    stretches = docs.join(repeated_anchors(docs, window), "doc_id").mapInArrow(cut, f"{span}, shard bigint, words binary")
    return stretches.repartition("shard").sortWithinPartitions("shard").mapInArrow(find, span)


def without_spans(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Number of words, number of words inside ``spans``, and the text without these; what stays keeps its white space."""
    if not spans:
        return len(text.split()), 0, text
    words = [match.span() for match in WORD_BYTES.finditer(text)]
    covered = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        covered[span["first"]] += 1
        covered[span["end"]] -= 1
    gone = np.cumsum(covered)[:-1] > 0
    parts, at = [], 0
    for first, end in zip(*(x.tolist() for x in _stretches(gone))):
        if gone[first]:
            parts.append(text[at : words[first][0]])
            at = words[end][0] if end < len(words) else len(text)
    return len(words), int(gone.sum()), b"".join([*parts, text[at:]])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``docs`` (``doc_id``, ``text``).

    Removes each word inside a window of ``window`` words that also starts
    earlier, as judged on the input. NULL text has no words and is kept as an empty
    text. Rows that share a ``doc_id`` count as one document for the order; rows without one
    have no place in it and stay whole. Columns of ``docs`` named in ``carry`` come back as the fields of ``carried``, which
    saves joining the texts to them again. Windows have at least ``ANCHOR_WORDS`` words.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"a window needs at least {ANCHOR_WORDS} words, not {window}")
    carried = F.struct(*carry) if carry else F.lit(None).cast("boolean")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), carried.alias("carried"))
    numbered = texts.filter("doc_id is not null")
    spans = repeated_spans(numbered.drop("carried"), window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [without_spans(text.as_py(), own.as_py() or []) for text, own in zip(batch["text"], batch["spans"])]
            n, removed, kept = zip(*found) if found else ((), (), ())
            columns = [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()), batch["carried"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept", "carried"])

    counts = StructType().add("n_words", "long").add("n_removed", "long").add("kept", "binary")
    schema = StructType([texts.schema["doc_id"], *counts, texts.schema["carried"]])
    joined = numbered.join(spans, "doc_id", "left").unionByName(texts.filter("doc_id is null"), allowMissingColumns=True)
    result = joined.mapInArrow(batches, schema)
    return result.select("doc_id", "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"), *["carried"][: len(carry)])


def deduplicated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without passages of 20 words or more that stand earlier."""
    words = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
