"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) and works on the Parquet table that the stage before it
wrote, so a stage can be run again without the earlier ones. All but the last return the columns they were given.

    run(spark, "/data/corpus")   # a folder with documents.parquet and labels.parquet
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.llm import mixing, packing, quality, simhash, substrings
from beatlens.llm.texts import WORD, read_table
from beatlens.sources.storage import new_run_folder, write_parquet


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` with another text, its length where there is a column for it, and the named columns only."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    return docs.select(*columns)


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_id``, which tells all rows apart: ``doc_id``, or where rows share or lack one, that and a row number.

    Ids sort as ``doc_id`` does, rows without one last. A plan that runs again may number its rows
    otherwise, so numbered documents are written first.
    """
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("_id", F.col("doc_id"))
    digits = lambda number: F.lpad(F.hex(number), 16, "0")
    place = F.coalesce(digits(F.col("doc_id").bitwiseXOR(F.lit(-(1 << 63)))), F.lit("~"))
    numbered = docs.withColumn("_id", F.concat(place, digits(F.monotonically_increasing_id())))
    return write_parquet(numbered, new_run_folder(docs.sparkSession, "rows"))


def _by_row(docs: DataFrame) -> DataFrame:
    """What operators read of documents with row ids, so that they return a row for each row."""
    return docs.select(F.col("_id").alias("doc_id"), "text", "source")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the base rules and the learned rules keep, unchanged; those with NULL or empty text go, being too short."""
    rows = _with_row_ids(docs)
    labels = read_table(spark, data_dir, "labels").join(rows.select("doc_id", "_id"), "doc_id")
    whole = rows.select(F.col("_id").alias("doc_id"), "text", F.struct(*docs.columns).alias("_row"))
    judged = quality.judge_documents(whole, labels.drop("doc_id").withColumnRenamed("_id", "doc_id"), carry=["_row"])
    return judged.filter("kept").select("carried._row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, unchanged; of repeated rows one stays."""
    rows = _with_row_ids(docs)
    first = simhash.near_duplicates(_by_row(rows)).filter("doc_id = component_id")
    return rows.join(first.select(F.col("doc_id").alias("_id")), "_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier; those with nothing else go."""
    others = [name for name in docs.columns if name != "text"]
    rows = _with_row_ids(docs).select(F.col("_id").alias("doc_id"), "text", F.struct(*others).alias("_others"))
    kept = substrings.remove_repeats(rows, carry=["_others"]).filter("n_removed < n_words or n_words = 0")
    return _with_text(kept.select("carried._others.*", "kept_text"), F.col("kept_text"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix as rows: a document taken more than once has a row for each time, one taken in part has its first words.

    Documents without words, NULL texts among them, add nothing to a source and go.
    """
    rows = _with_row_ids(docs)
    mix = mixing.mix_documents(_by_row(rows)).select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    size, taken = F.greatest(F.col("_size"), F.lit(1)), F.col("_taken")
    whole = F.array_repeat(F.col("_size"), F.floor(taken / size).cast("int"))
    rows = rows.join(mix.filter("_taken > 0"), "_id").withColumn(
        "_words", F.explode(F.filter(F.concat(whole, F.array(taken % size)), lambda n: n > 0))
    )
    begin = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("_words").cast("int")), " ")
    return _with_text(rows, F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(begin), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens; a NULL or empty text is its end token alone."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is written to the shared folder and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
