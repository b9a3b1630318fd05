"""Quality rules: an ordered list of threshold conjunctions, learned from labelled text statistics."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from beatlens.llm.texts import read_table

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
WORD = re.compile(r"\w+")
# A word is typical of toxic texts if at least so many toxic documents have it, and so many times the share of the others.
TOXIC_DOCUMENTS = 5
TOXIC_RATIO = 20
# The learner reads at most this many labelled documents.
LABELLED_ROWS = 20_000
THRESHOLDS_PER_FEATURE = 64
MAX_CONDITIONS = 4
# A rule stays if at least this share of what it rejects in the held-back third is bad.
LEAST_PRECISION = 0.9


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The values named in ``STATISTICS`` for one whole text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words`` the words inside
    three-word windows that the text holds more than once.
    """
    words = text.split()
    n, joined = len(words), b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if n > 3:
        place = dict(zip(words, range(n)))
        word = np.fromiter(map(place.__getitem__, words), np.int64, n)
        _, pair = np.unique(word[:-1] * n + word[1:], return_inverse=True)
        _, window, count = np.unique(pair[:-1] * n + pair[1:], return_inverse=True, return_counts=True)
        twice = count[window] > 1
        repeated = int((np.r_[twice, False, False] | np.r_[False, twice, False] | np.r_[False, False, twice]).sum())
    return (
        n, len(joined.decode("utf-8", "replace")), len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated, len(lines), len(joined) - len(joined.translate(None, CAPITALS)),
    )


def drawn_rows(rows: DataFrame) -> DataFrame:
    """At most ``LABELLED_ROWS`` of the rows, those whose ``doc_id`` has the lowest hash.

    A bound on the hash, taken from the number of rows, comes first: it leaves about a tenth more rows than are
    drawn, at any size, so that few have to be brought together and sorted.
    """
    draw, share = F.xxhash64("doc_id"), 1.1 * LABELLED_ROWS / max(rows.count(), 1)
    lowest = rows.filter(draw < int(share * 2**64) - 2**63) if share < 1 else rows
    return lowest.orderBy(draw).limit(LABELLED_ROWS)


def toxic_words(docs: DataFrame, labels: DataFrame) -> frozenset[str]:
    """Lower-case words typical of documents labelled toxic, learned from at most ``LABELLED_ROWS`` chosen by a hash of the id."""
    if "toxic" not in labels.columns:
        return frozenset()
    known = labels.filter("toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    sample = drawn_rows(known.join(docs.select("doc_id"), "doc_id", "left_semi"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            # None counts the documents themselves.
            found = {True: Counter(), False: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                found[toxic].update({None, *WORD.findall((text.as_py() or "").lower())})
            words = list(found[True] | found[False])
            counts = [pa.array([found[toxic][word] for word in words], pa.int64()) for toxic in (True, False)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *counts], ["word", "toxic", "others"])

    counts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    counts = counts.mapInArrow(batches, "word string, toxic bigint, others bigint").groupBy("word").agg(F.sum("toxic"), F.sum("others"))
    found = {word: own for word, *own in counts.filter(F.col("word").isNull() | (F.col("sum(toxic)") >= TOXIC_DOCUMENTS)).collect()}
    n_toxic, n_others = found.pop(None, (0, 0))
    # Half a document is added, so that a word which the others lack has a ratio too.
    return frozenset(word for word, (toxic, others) in found.items() if toxic * n_others > TOXIC_RATIO * (others + 0.5) * n_toxic)


def document_statistics(docs: DataFrame, toxic: frozenset[str] = frozenset(), carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the ``STATISTICS`` of every row's whole text and ``n_toxic_words``, its words in ``toxic``; NULL text has zeros.

    The columns named in ``carry`` come along unchanged in the struct ``carried``, if there are any.
    """
    names = [*STATISTICS, "n_toxic_words"]

    def values(text: bytes) -> tuple[int, ...]:
        words = WORD.findall(text.decode("utf-8", "replace").lower()) if toxic else []
        return *text_statistics(text), sum(map(toxic.__contains__, words))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.array([values(text.as_py() or b"") for text in batch["text"]], np.int64).reshape(-1, len(names))
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *map(pa.array, found.T.copy())], [*kept, *names])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), *([F.struct(*carry).alias("carried")] if carry else []))
    schema = StructType([field for field in rows.schema if field.name != "text"] + [StructField(name, LongType()) for name in names])
    return rows.mapInArrow(batches, schema)


def features() -> dict[str, Column]:
    """What the rules compare with thresholds: length and shares."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "chars_per_word": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
        "toxic_word_share": share("n_toxic_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def learn_rules(names: Sequence[str], values: np.ndarray, bad: np.ndarray, seed: int = 42) -> list[Rule]:
    """Rules that reject bad rows, in order, by sequential covering.

    Each rule grows on two thirds of the rows that earlier rules left: the condition that leaves
    the purest cover (by Laplace's estimate, which distrusts small covers) is added until no good row is covered. It is
    then pruned from its end to the length that does best on the last third. Learning ends when
    a rule isn't precise enough there. Without bad or without good rows there are no rules.
    """
    rng, rules = np.random.default_rng(seed), []
    grid = [np.unique(np.quantile(column, np.linspace(0, 1, THRESHOLDS_PER_FEATURE))) for column in values.T] if len(values) else []
    left = np.ones(len(bad), bool)
    part = rng.random(len(bad)) < 2 / 3
    test = lambda k, above, cut: values[:, k] > cut if above else values[:, k] <= cut
    while (left & part & bad).any() and not bad.all():
        covered, grown = left & part, []
        while len(grown) < MAX_CONDITIONS and (covered & ~bad).any():
            purity = lambda rows: ((rows & bad).sum() + 1) / (rows.sum() + 2)
            best = (purity(covered), None)
            for k, cuts in enumerate(grid):
                for cut in cuts:
                    for above in (True, False):
                        best = max(best, (purity(covered & test(k, above, cut)), (k, above, float(cut))), key=lambda x: x[0])
            if best[1] is None:
                break
            grown.append(best[1])
            covered = covered & test(*best[1])
        held, scores = left & ~part, []
        for condition in grown:
            held = held & test(*condition)
            scores.append(((held & bad).sum() / max(held.sum(), 1), int((held & bad).sum())))
        worth = [(precise * hits, -k) for k, (precise, hits) in enumerate(scores) if precise >= LEAST_PRECISION]
        if not worth:
            break
        grown = grown[: 1 - max(worth)[1]]
        rules.append(tuple(Condition(names[k], above, cut) for k, above, cut in grown))
        left &= ~np.logical_and.reduce([test(*condition) for condition in grown])
    return rules


def verdict(rules: Sequence[Rule]) -> Column:
    """The rules as one conditional expression: false by the first rule that holds, true where none does."""
    decided = None
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        decided = F.when(holds, F.lit(False)) if decided is None else decided.when(holds, F.lit(False))
    return F.lit(True) if decided is None else decided.otherwise(F.lit(True))


def rules_from_labels(docs: DataFrame, labels: DataFrame, toxic: frozenset[str] = frozenset()) -> list[Rule]:
    """Learn from the labelled documents, at most ``LABELLED_ROWS`` chosen by a hash of the id; only their texts are measured.

    ``labels`` has ``doc_id``, ``quality`` (1 or 0) and maybe ``toxic`` (1 or 0). Documents of quality 0 and toxic ones are bad.
    """
    is_toxic = F.coalesce(F.col("toxic") == 1, F.lit(False)) if "toxic" in labels.columns else F.lit(False)
    known = labels.select("doc_id", ((F.col("quality") == 0) | is_toxic).alias("bad")).filter("bad is not null")
    sample = drawn_rows(known.join(docs.select("doc_id"), "doc_id", "left_semi"))
    chosen = document_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), toxic, carry=["bad"])
    # Rows that share an id can outnumber the sample, so the bound is set again.
    chosen = chosen.orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS)
    rows = chosen.select("carried.bad", *[column.alias(name) for name, column in features().items()]).collect()
    table = np.array([list(row) for row in rows], np.float64).reshape(-1, 1 + len(features()))
    return learn_rules(list(features()), table[:, 1:], table[:, 0] > 0)


def judge_documents(docs: DataFrame, labels: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the ``STATISTICS``, ``n_toxic_words``, ``base_failed`` and ``kept`` for every row of ``docs``.

    The columns named in ``carry`` come along in the struct ``carried``, so that judged documents need no join with their texts.
    ``base_failed``: under 50 words, or over half of the words in repeated three-word
    windows. Such documents aren't kept; the learned rules decide on the others. NULL
    and empty texts fail. Without labels, all that pass the base are kept.
    """
    toxic = toxic_words(docs, labels)
    rules = rules_from_labels(docs, labels, toxic)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return document_statistics(docs, toxic, carry).withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for all documents, with rules learned from the table of labels."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
