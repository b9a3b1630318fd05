"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.llm.texts import read_table, word_count
from beatlens.sources.storage import new_run_folder, write_parquet

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3


def apportion(parties: DataFrame, by: Sequence[str], keys: Sequence[str], weight: str, seats: str) -> DataFrame:
    """Add ``quota``: the whole seats each party gets of its group's ``seats``, by highest quotients.

    Seat ``s`` of a party (from 0) has the quotient ``weight / (2 s + 1)``; the
    group's seats go to the highest quotients, ties to the lower ``keys``. A
    party's quota lies within ``share * n / (2 seats) + 1/2`` of its exact share
    (``n`` parties), so only the seats in that band are ranked: about three
    rows a party, however many seats there are.
    """
    group = Window.partitionBy(*by)
    share = F.col(seats) * F.col(weight) / F.sum(weight).over(group)
    slack = share * F.count("*").over(group) / (2 * F.greatest(F.col(seats), F.lit(1))) + 1
    banded = (
        parties.withColumn("_share", F.coalesce(share, F.lit(0.0)))
        .withColumn("_slack", F.coalesce(slack, F.lit(1.0)))
        .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_share") - F.col("_slack"))).cast("long"))
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    )
    ranked = banded.withColumn(
        "_seat", F.explode(F.sequence("_sure", F.ceil(F.col("_share") + F.col("_slack")).cast("long")))
    ).withColumn(
        "_rank",
        F.row_number().over(group.orderBy((F.col(weight) / (2 * F.col("_seat") + 1)).desc(), *keys, "_seat")),
    )
    won = F.count(F.when((F.col("_rank") <= F.col("_open")) & (F.col(weight) > 0), 1))
    return ranked.groupBy(*parties.columns).agg((F.first("_sure") + won).alias("quota"))


def source_targets(sources: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` words to each row of ``source``, ``source_size``.

    Sources in code point order (NULL last) weigh ``weights``, repeating. They
    share the sum of all sizes by weight; none gets over ``max_epochs`` times its
    size, and what is over is shared by weight among the others. Sorted by
    size per weight, the capped sources come first, and the level of the others
    (target per weight) is the highest that any such cut gives.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cap = F.col("source_size") * max_epochs
    weighed = sources.withColumn("_weight", F.element_at(F.lit(list(map(float, weights))), (place - 1) % len(weights) + 1))
    everything = Window.partitionBy()
    by_room = Window.orderBy(cap / F.col("_weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    return (
        weighed.withColumn("_level", level)
        .withColumn("target", F.least(cap.cast("double"), F.col("_weight") * F.max("_level").over(everything)))
        .drop("_weight", "_level")
    )


def mix(sized: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS,
        block_words: int = 128, shard_words: int = 1_000_000, seed: int = 42) -> DataFrame:
    """Choose how many words of each document the mix takes.

    ``sized`` has ``doc_id``, ``source`` and ``size`` (words); it is read several
    times, so it should be a narrow written table. Returns these with
    ``source_size``, ``target`` (its source's words in the mix) and ``taken``.

    Each source is dealt into shards of about ``shard_words``, so a source
    with most of the rows is worked on by many tasks. Blocks of ``block_words`` are
    apportioned among the sources, then each source's blocks among its shards.
    In its shard, a quota takes whole rounds over all documents first; what is left
    takes blocks from the front of a seeded shuffle, which may end inside a
    document. The same rows and seed give the same mix. Documents without words
    take none; a source without words has the target 0.
    """
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    blocks = F.round(F.sum("target").over(Window.partitionBy("_all")) / block_words).cast("long")
    quotas = apportion(sources.withColumn("_all", F.lit(0)).withColumn("_blocks", blocks), ["_all"], ["source"], "target", "_blocks")
    quotas = quotas.select("source", "source_size", "target", F.col("quota").alias("source_quota"))

    shard_count = F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words)
    shuffled: Column = F.xxhash64("doc_id", F.lit(seed))
    dealt = sized.join(quotas.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    dealt = dealt.withColumn("_shard", F.pmod(F.xxhash64("doc_id", F.lit("shard")), shard_count))
    shards = dealt.groupBy("source", "_shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, ["source"], ["_shard"], "shard_size", "source_quota").select(
        F.col("source").alias("_source"), F.col("_shard").alias("_number"), "shard_size",
        F.least(F.col("quota") * block_words, F.col("shard_size") * max_epochs).alias("_words"),
    )
    rounds = F.coalesce(F.floor(F.col("_words") / F.nullif(F.col("shard_size"), F.lit(0))), F.lit(0))
    in_shard = Window.partitionBy("source", "_shard").orderBy(shuffled, "doc_id", "size")
    start = F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rest = F.col("_words") - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return dealt.join(
        shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_number"))
    ).select("doc_id", "source", "size", "source_size", "target", (rounds * F.col("size") + part).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """``mix`` over ``docs`` (``doc_id``, ``text``, ``source``), sized by their words; NULL text has none."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(write_parquet(sized, new_run_folder(docs.sparkSession, "mix")), **settings)


def document_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document in a mix of all sources to their target weights."""
    return mix_documents(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
