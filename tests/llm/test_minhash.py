"""MinHash near-duplicates against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import numpy as np

from beatlens.llm import minhash

WORDS = [f"w{k}" for k in range(300)]


def plain_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def plain_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {k: plain_set(text) for k, text in texts.items()}
    root = {k: k for k in texts}

    def top(k: int) -> int:
        return k if root[k] == k else top(root[k])

    for a, own in sets.items():
        for b, other in sets.items():
            if a < b and own and 100 * len(own & other) >= 80 * len(own | other) and top(a) != top(b):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {k: (len(own), top(k)) for k, own in sets.items()}


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts: dict[int, str | None] = dict(enumerate([None, "", " \n\t ", "One", "one", "ONE two", "one TWO", "é ü", "x" * 5000, "a b " * 9000]))
    # A group of copies with few to many edits, so that some are linked only through others, or to none.
    original = rng.choices(WORDS, k=100)
    while len(texts) < 260:
        kind = rng.random()
        words = edited(rng, original, rng.randrange(14)) if kind < 0.6 else rng.choices(WORDS, k=rng.randint(1, 60))
        texts[5000 - 7 * len(texts)] = " ".join(words if kind < 0.9 else rng.choice([t for t in texts.values() if t]).split())
    rows = [(k, text, 1, "x", 2) for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, node string, keys int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}
    assert got == plain_components(texts)


def test_rows_without_or_with_the_same_id_and_empty_tables(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "d e f"), (5, "d e f"), (None, "g h"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 2, 5), (5, 2, 5), (5, 2, 5), (5, 2, 5), (None, 1, None), (None, 0, None)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).collect() == []


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(1)
    slots = rng.integers(0, 1 << minhash.SLOT_BITS, len(minhash.MASKS), np.uint64)
    keys = set(minhash.chunk_keys(slots)[0].tolist())
    for _ in range(300):
        other = slots.copy()
        other[rng.choice(len(slots), 2 * minhash.CHUNKS - 1, replace=False)] += np.uint64(1)
        assert keys & set(minhash.chunk_keys(other)[0].tolist())


def test_outlines_never_rule_out_a_link():
    rng = np.random.default_rng(2)
    for n in (1, 30, 5000):
        own = np.unique(rng.integers(0, 1 << 63, n, np.uint64))
        other = np.unique(np.r_[own[n // 9 :], rng.integers(0, 1 << 63, n // 9, np.uint64)])
        bits = np.bitwise_count(minhash.outline(own) ^ minhash.outline(other)).sum()
        assert bits <= len(np.setxor1d(own, other))
