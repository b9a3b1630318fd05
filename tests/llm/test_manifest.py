"""The dataset manifest against a plain tree, and what a proof tells of altered rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from beatlens.llm.manifest import folded_root, proof_hash, prove_rows, row_hash


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node the hashes beside its way up."""
    beside, level, at = [[] for _ in nodes], nodes, list(range(len(nodes)))
    while len(level) > 1:
        for k, place in enumerate(at):
            beside[k] += level[place ^ 1 : (place ^ 1) + 1]
        at = [place // 2 for place in at]
        level = [sha("".join(level[k : k + 2])) for k in range(0, len(level), 2)]
    return level[0], beside


def test_proofs_equal_those_of_a_plain_tree(spark):
    rng = random.Random(4)
    sizes = {None: 5, "": 1, "é": 2, "a": 700, "z": 257, "Z": 3}
    rows = [(part, key, sha(f"{part}{key}")) for part, n in sizes.items() for key in rng.sample(range(-5000, 5000), n)]
    rows.append(rows[0])
    rng.shuffle(rows)
    parts = sorted(sizes, key=lambda part: (part is not None, (part or "").encode()))
    trees = {part: sorted((key, leaf) for own, key, leaf in rows if own == part) for part in parts}
    built = {part: plain_tree([leaf for _, leaf in own]) for part, own in trees.items()}
    root, above = plain_tree([built[part][0] for part in parts])
    expected = sorted(
        (leaf, built[part][0], root, sha("".join(beside + above[k])), root)
        for k, part in enumerate(parts) for (_, leaf), beside in zip(trees[part], built[part][1])
    )
    # Columns named like those that the manifest uses itself.
    docs = spark.createDataFrame(rows, "part string, key long, leaf string").withColumn("node", F.lit(1)).withColumn("up", F.lit("x"))
    proved = prove_rows(docs)
    assert proved.columns == [*docs.columns, "subroot", "root", "proof"]
    found = proved.select("leaf", "subroot", "root", proof_hash(F.col("proof")), folded_root(F.col("leaf"), F.col("proof")))
    assert sorted(map(tuple, found.collect())) == expected


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.range(40).select(F.lit("a").alias("part"), F.col("id").alias("key"), row_hash(["id"]).alias("leaf"))
    proved = prove_rows(rows).withColumn("changed", F.when(F.col("key") % 3 == 0, F.col("key") + 1).otherwise(F.col("key")))
    whole = folded_root(row_hash(["changed"]), F.col("proof")) == F.col("root")
    assert all(r.whole == (r.key % 3 > 0) for r in proved.select("key", whole.alias("whole")).collect())


def test_one_row_is_its_own_root_and_none_give_none(spark):
    one = spark.createDataFrame([(None, None, "f" * 64)], "part string, key long, leaf string")
    assert [(r.subroot, r.root, r.proof) for r in prove_rows(one).collect()] == [("f" * 64, "f" * 64, [])]
    assert prove_rows(one.limit(0)).collect() == []


@pytest.mark.parametrize("one, other", [(("ab", "c"), ("a", "bc")), ((None, ""), ("", None)), (("-", "x"), (None, "x"))])
def test_row_hashes_tell_values_apart(spark, one, other):
    rows = spark.createDataFrame([one, other], "a string, b string")
    assert rows.select(row_hash(["a", "b"]).alias("h")).distinct().count() == 2
