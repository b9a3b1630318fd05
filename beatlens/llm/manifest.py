"""A Merkle manifest of a dataset: a hash for every row, a tree of hashes for every group of rows, one root for all.

Whoever holds the root can check a single row with the row's proof, the hashes beside its way up to the root.
Proofs are found by pointer jumping: every node holds the segment of its proof up to an ancestor, and each self-join
appends the ancestor's own segment, which doubles the distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.sources.storage import new_run_folder, write_parquet

# Levels of the tree that one grouping builds; a group holds at most two to this power of nodes.
STEP_LEVELS = 8
NULL_MARK = "-"


def digest(value: Column) -> Column:
    """SHA-256 as 64 lower-case hex digits."""
    return F.sha2(value, 256)


def row_hash(columns: Sequence[Column | str]) -> Column:
    """Hash of a row's values in this order; each stands as its UTF-8 length, a colon and its text, NULL as a dash.

    The lengths keep values apart, so ('ab', 'c') and ('a', 'bc') differ, and so do NULL, '' and '-'.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit(NULL_MARK)) for t in texts]
    return digest(F.concat(*parts))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof: equal to the manifest's root only for the row that was hashed."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(F.concat(beside["before"], node, beside["after"])))


def proof_hash(proof: Column) -> Column:
    """Hash of all hashes of a proof, from the leaf's level up."""
    return digest(F.concat_ws("", F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"]))))


def _places(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` with ``_place``, the number from 0 of each row within its ``_tree`` by ``key``, and ``_leaves``, how many it has.

    Rows are sorted into ranges, written with their place in the range, and moved up by the rows of the ranges before.
    """
    ranged = leaves.repartitionByRange("_tree", "key", "leaf").sortWithinPartitions("_tree", "key", "leaf")
    ranged = write_parquet(ranged.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/ranged")
    ranged = ranged.withColumn("_range", F.shiftright("_row", 33))
    sizes = ranged.groupBy("_tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    moves = sizes.select(
        "_tree", "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_move"), F.sum("_n").over(tree).alias("_leaves")
    )
    # Written, so that Spark knows how few rows these are and leaves the rows where they lie.
    moves = write_parquet(moves, f"{folder}/moves")
    return ranged.join(moves, ["_tree", "_range"]).withColumn("_place", F.col("_row") + F.col("_move")).drop("_row", "_range", "_move")


def _parents(level: Column) -> Column:
    """The hashes of each two neighbours of a level; the last one may stand alone."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int"))
    return F.transform(numbers, lambda i: digest(F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit("")))))


def _climb(nodes: DataFrame) -> DataFrame:
    """One step up: for each group of neighbouring ``nodes`` its ancestor's ``top`` and every node's ``segment`` towards it.

    ``nodes`` has ``_tree``, ``_place``, ``node`` and ``levels``, the number of levels up to the root.
    """
    shift = lambda value, by: F.call_function("shiftright", value, by)
    groups = nodes.groupBy("_tree", F.shiftright("_place", STEP_LEVELS).alias("up"), "levels").agg(
        F.array_sort(F.collect_list(F.struct("_place", "node"))).alias("own")
    )
    steps = F.slice(F.lit(list(range(STEP_LEVELS))), F.lit(1), F.least("levels", F.lit(STEP_LEVELS)))
    groups = groups.withColumn("steps", steps).withColumn(
        "tree", F.aggregate("steps", F.array("own.node"), lambda built, _: F.concat(built, F.array(_parents(F.element_at(built, -1)))))
    )
    inside = lambda place: place.bitwiseAND(F.lit((1 << STEP_LEVELS) - 1)).cast("int")

    def beside(place: Column, level: Column) -> Column:
        at, row = shift(inside(place), level), F.get("tree", level)
        odd = at % 2 == 1
        left, right = F.when(odd, F.get(row, at - 1)), F.when(~odd, F.get(row, at + 1))
        return F.struct(F.coalesce(left, F.lit("")).alias("before"), F.coalesce(right, F.lit("")).alias("after"))

    held = F.transform(
        "own", lambda own: F.struct(own["_place"].alias("_place"), F.transform("steps", lambda level: beside(own["_place"], level)).alias("segment"))
    )
    return groups.select("_tree", "up", "levels", F.element_at(F.element_at("tree", -1), 1).alias("top"), held.alias("held"))


def _jump(held: DataFrame, above: DataFrame) -> DataFrame:
    """Every node's segment with that of the ancestor where it ends; nodes at the root stay as they are."""
    return held.join(above, ["_tree", "up_step", "up"], "left").select(
        "step", "_tree", "_place", F.concat("segment", F.coalesce("more", F.array())).alias("segment"),
        F.coalesce("next_step", "up_step").alias("up_step"), F.coalesce("next", "up").alias("up"),
    )


def _tree_proofs(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``proof`` of each leaf (``_tree``, ``_place``) within its tree, and the ``root`` of each ``_tree``.

    ``leaves`` has ``_tree``, ``_place``, ``leaf`` and ``_leaves``.
    """
    height = F.when(F.col("_leaves") > 1, F.length(F.conv(F.hex(F.col("_leaves") - 1), 16, 2))).otherwise(0).cast("int")
    nodes, step, pointers, roots = leaves.select("_tree", "_place", F.col("leaf").alias("node"), height.alias("levels")), 0, [], []
    while True:
        built = write_parquet(_climb(nodes), f"{folder}/step-{step}")
        pointers.append(built.select(F.lit(step).alias("step"), "_tree", F.inline("held"), F.lit(step + 1).alias("up_step"), "up"))
        roots.append(built.filter(F.col("levels") <= STEP_LEVELS).select("_tree", F.col("top").alias("root")))
        nodes = built.filter(F.col("levels") > STEP_LEVELS).select(
            "_tree", F.col("up").alias("_place"), F.col("top").alias("node"), (F.col("levels") - STEP_LEVELS).alias("levels")
        )
        step += 1
        if nodes.isEmpty():
            break
    union = lambda tables: tables[0] if len(tables) == 1 else tables[0].unionByName(union(tables[1:]))
    held, distance = pointers[0], 1
    # Only these are ancestors: far fewer than the leaves, and written, so that Spark knows it.
    upper = write_parquet(union(pointers[1:]), f"{folder}/jump-1") if step > 1 else None
    while distance < step:
        above = upper.select("_tree", F.col("step").alias("up_step"), F.col("_place").alias("up"), F.col("segment").alias("more"),
                             F.col("up_step").alias("next_step"), F.col("up").alias("next"))
        held, upper = _jump(held, above), write_parquet(_jump(upper, above), f"{folder}/jump-{2 * distance}")
        distance *= 2
    return held.select("_tree", "_place", F.col("segment").alias("proof")), union(roots)


def prove_rows(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``part``, ``key``, ``leaf`` and any others) with ``subroot`` of the part, ``root`` of all and ``proof``.

    In each part, leaves stand by ``key``; each two neighbours become the hash of their hashes joined, a last single one the
    hash of its own, until one node is left, the part's subroot (a lone leaf itself). The subroots, NULL part first and then by
    UTF-8 bytes, lead to the root in the same way. A proof has an entry for each level from the leaf up: what stands
    ``before`` and ``after`` the node there, empty where nothing does.

    Rows alike in part, key and hash are interchangeable. An empty table gives an empty result. No step holds more of a part
    than two to the power of ``STEP_LEVELS`` neighbours.
    """
    folder = new_run_folder(leaves.sparkSession, "manifest")
    leaves = write_parquet(leaves, f"{folder}/leaves")
    parts = leaves.select("part").distinct().select(
        F.col("part").alias("_part"), (F.row_number().over(Window.orderBy(F.asc_nulls_first("part"))) - 1).cast("long").alias("_tree")
    )
    parts = write_parquet(parts, f"{folder}/parts")
    placed = write_parquet(
        _places(leaves.join(parts, F.col("part").eqNullSafe(F.col("_part"))).drop("_part"), folder), f"{folder}/placed"
    )
    proofs, subroots = _tree_proofs(placed, f"{folder}/rows")
    count = subroots.select(F.count("*").over(Window.partitionBy()).alias("_leaves"), F.col("_tree").alias("_place"), F.col("root").alias("leaf"))
    top_proofs, top = _tree_proofs(count.withColumn("_tree", F.lit(0).cast("long")), f"{folder}/parts-tree")
    above = top_proofs.join(top, "_tree").select(F.col("_place").alias("_tree"), F.col("proof").alias("_rest"), "root")
    above = write_parquet(above.join(subroots.withColumnRenamed("root", "subroot"), "_tree"), f"{folder}/above")
    # Rows and proofs both grow with the dataset, so neither is ever broadcast.
    return placed.join(proofs.hint("merge"), ["_tree", "_place"]).join(above, "_tree").select(
        *leaves.columns, "subroot", "root", F.concat("proof", "_rest").alias("proof")
    )
