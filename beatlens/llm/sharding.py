"""Dealing documents into shards of near equal size by sampled splitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.llm.texts import read_table, utf8
from beatlens.sources.storage import new_run_folder, write_parquet

ROW_OVERHEAD_BYTES = 16
# A range with more rows is subdivided, so that no task sorts many more than these.
PIECE_ROWS = 1_000_000


def range_shards(rows: DataFrame, shards: int = 40, ranges: int = 160, sample_draws: int = 20_000) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    ``rows`` has ``key`` (long, rows of one key stay together where their size
    allows), ``doc_id`` (breaks ties) and ``size`` (long, at least 1). It is
    read several times, so it should be a narrow written table.

    1. Rows are drawn with a chance in proportion to their size; the draws'
       quantiles are the splitters. Only the splitters reach the driver.
    2. Splitters cut the keys into ranges, whose true sizes are then summed.
       A splitter is a range of its own, since a key with very many rows is one. Ranges of
       over twice the mean size or ``PIECE_ROWS`` rows are subdivided, by document id at a splitter and else by
       key, so what a task sorts doesn't grow with the table.
    3. Running sizes inside each piece plus the sizes of the pieces before it
       give each row's place in the whole order, which the shards cut evenly. A key of up to a
       hundredth of a shard is never cut: a shard departs from the mean by less than
       that or its two border rows.

    An empty table gives an empty result. Rows alike in every column are
    interchangeable; they get different slots. Columns that ``rows`` has beside
    the three named ones pass through.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    chance = F.pmod(F.xxhash64("key", "doc_id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    draws = F.floor(F.col("size") * sample_draws / max(total, 1) + chance).cast("long")
    cuts = [i / ranges for i in range(1, ranges)]
    splitters = (
        rows.select(F.col("key").cast("double").alias("key"), draws.alias("draws"))
        .filter("draws > 0")
        .agg(F.percentile("key", F.lit(cuts), F.col("draws")))
        .first()[0]
    )
    splitters = F.array(*[F.lit(float(x)) for x in sorted(set(splitters or [0.0]))])
    key = F.col("key").cast("double")
    ranged = rows.withColumn("_range", F.size(F.filter(splitters, lambda s: s < key)) + F.size(F.filter(splitters, lambda s: s <= key)))

    by_size, by_rows = F.ceil(F.sum("size") * ranges / (2 * max(total, 1))), F.ceil(F.count("*") / PIECE_ROWS)
    pieces = ranged.groupBy("_range").agg(F.greatest(by_size, by_rows).cast("long").alias("_pieces"))
    dealt_by = F.when(F.col("_range") % 2 == 1, F.xxhash64("doc_id")).otherwise(F.xxhash64("key"))
    split = ranged.join(F.broadcast(pieces), "_range").withColumn("_piece", F.pmod(dealt_by, F.col("_pieces")))
    in_order = Window.orderBy("_range", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        split.groupBy("_range", "_piece")
        .agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
        .select(
            "_range", "_piece",
            F.coalesce(F.sum("_bytes").over(in_order), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("_rows").over(in_order), F.lit(0)).alias("_rows_before"),
        )
    )
    in_piece = Window.partitionBy("_range", "_piece").orderBy("key", "doc_id")
    of_key = Window.partitionBy("_range", "_piece", "key")
    start = F.sum("size").over(in_piece.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") + F.col("_bytes_before")
    whole = F.sum("size").over(of_key) * shards * 100 <= total
    placed = (
        split.join(F.broadcast(before), ["_range", "_piece"])
        .select(
            *rows.columns, "_range", "_piece", start.alias("_start"), whole.alias("_whole"),
            (F.row_number().over(in_piece) + F.col("_rows_before")).alias("_place"),
        )
        .withColumn("_start", F.when(F.col("_whole"), F.min("_start").over(of_key)).otherwise(F.col("_start")))
        .select(*rows.columns, F.floor(F.col("_start") * shards / max(total, 1)).cast("int").alias("shard"), "_place")
    )
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *rows.columns, "shard", (F.col("_place") - F.col("_first")).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text``) into shards of near equal bytes, equal texts next to each other.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16; NULL text has
    none), ``text_crc32``, ``shard`` and ``slot``. NULL and empty texts count as
    equal. Copies of one text lie in one shard if together they have up to a hundredth of its
    bytes. Larger groups may be cut, since shards of equal size come first.
    """
    text = utf8(F.col("text"))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    narrow = write_parquet(narrow, new_run_folder(docs.sparkSession, "shards"))
    return range_shards(narrow, shards).drop("key")


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
