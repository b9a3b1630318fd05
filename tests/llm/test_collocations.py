"""Phrase counts and collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from beatlens.llm import collocations
from beatlens.llm.phrase_index import PhraseIndex

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows: list[tuple[str | None, str | None]], top: int, least: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes["und" if lang is None else lang] += len(words)
            counts["und" if lang is None else lang].update(tuple(words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    result = []
    for lang, times in counts.items():
        frequent = {p: a for p, a in times.items() if a >= least and len(p) > 1}
        inside = {p[k : k + n] for p, a in frequent.items() for n in range(2, len(p)) for k in range(len(p) - n + 1) if a >= times[p[k : k + n]]}
        scored = []
        for p in frequent.keys() - inside:
            score, cut = min((1000 * times[p] * sizes[lang] // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -times[p], " ".join(p).encode(), times[p[:cut]], times[p[cut:]]))
        result += [(lang, k, p.decode(), -a, l, r, sizes[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("block_words", [300, 2_000_000])
def test_collocations_equal_plain_counting(spark, monkeypatch, block_words):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block_words)
    rng = random.Random(6)
    vocabulary = ["a", "A", "b", "é", "É", "ca f", "d-d", "x y", "\x00", "the"]
    text = lambda: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ". ", "\r\n", ", ", " ; "]) for _ in range(rng.randint(0, 80)))
    rows = [(rng.choice(["en", "en", None, "und", ""]), text()) for _ in range(80)]
    rows += [("en", None), (None, ""), ("en", " \n .,"), ("fr", "a b " * 3000)] + [("en", "New York city hall")] * 9
    docs = spark.createDataFrame([(lang, words, 1, "x") for lang, words in rows], "lang string, text string, n int, phrase string")
    got = collocations.collocations(docs, top=40, least_count=4)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 40, 4)


def test_frequent_triples_are_found_among_one_row_for_each_triple(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 400)
    monkeypatch.setattr(collocations, "BATCH_ROWS", 50)
    rng = random.Random(4)
    texts = [[rng.choice("aaaabbbccdefghijkl") for _ in range(40)] for _ in range(60)]
    docs = spark.createDataFrame([("en", " ".join(words)) for words in texts], "lang string, text string").coalesce(2)
    blocks = collocations.phrase_blocks(docs).collect()
    assert len(blocks) > 3
    columns = "block bigint, key bigint, first boolean, times bigint"
    counted = spark.createDataFrame(blocks).select("block", "lang", "tokens", "words").mapInArrow(collocations._count_triples, columns)

    triples = Counter(tuple([*words, "."][k : k + 3]) for words in texts for k in range(39))
    found, n_rows = set(), 0
    frequent = {(row.block, row.key) for row in collocations._frequent(counted, 12, len(blocks)).collect() if row.triple}
    for row in blocks:
        block = collocations.Block(row.asDict())
        spelt = {}
        for at, key in zip(*block.triples()):
            spelt[int(key.view(np.int64))] = tuple(block.words[k].decode("latin-1").replace("\xff", ".") for k in block.tokens[at : at + 3])
        n_rows += len(spelt) + np.count_nonzero(block.counts)
        found |= {triple for key, triple in spelt.items() if (row.block, key) in frequent}
    assert found == {triple for triple, times in triples.items() if times >= 12}
    assert counted.count() == n_rows


def test_a_function_gets_one_block_at_a_time(spark):
    texts = spark.range(30).coalesce(1).selectExpr("id as block", "'a b' as words")
    keys = spark.range(100).selectExpr("id % 20 as block", "id as key")
    sizes = lambda block, own: pa.table({"blocks": [block.num_rows], "keys": [own.num_rows]})
    got = collocations._block_by_block(texts, keys).applyInArrow(sizes, "blocks long, keys long").collect()
    assert Counter(map(tuple, got)) == {(1, 5): 20, (1, 0): 10}


def test_nothing_comes_of_nothing(spark):
    docs = spark.createDataFrame([("en", "a b"), ("en", None)], "lang string, text string")
    assert collocations.collocations(docs).collect() == []
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_index_enumerates_every_phrase_once_from_either_side():
    rng = np.random.default_rng(3)
    text = np.r_[0, rng.integers(0, 5, 600), 0]
    index = PhraseIndex(text, 4)
    both_ways = index.extend(index.extend(index.words(), 0), 0), index.extend(index.extend(index.words(), 1), 1)
    found = [*index.phrases(), *both_ways]
    for phrases, length in zip(found, (2, 3, 4, 3, 3)):
        windows = (tuple(text[k : k + length].tolist()) for k in range(len(text) - length + 1))
        got = dict(zip(map(tuple, phrases.letters.tolist()), phrases.counts.tolist()))
        assert got == Counter(w for w in windows if 0 not in w) and len(got) == len(phrases.counts)
