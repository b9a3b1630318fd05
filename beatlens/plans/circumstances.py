"""Circumstances of crimes that often occur together."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from beatlens.functions.labels import day_part, method_codes
from beatlens.sources.storage import new_run_folder, write_parquet

# What a circumstance is called, and the column that holds its value.
CIRCUMSTANCES = {"crime": "crm_cd_desc", "premise": "premise", "weapon": "weapon_desc", "victim": "vict_sex"}


def _numbered(held: DataFrame, known: list[str]) -> DataFrame:
    """The ``items`` of each row that are ``known``, as their places in that list."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            items = batch["items"]
            number = pc.index_in(items.flatten(), pa.array(known, items.type.value_type))
            lengths = np.bincount(pc.list_parent_indices(items).filter(number.is_valid()), minlength=len(items))
            offsets = pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, number.drop_null())], ["items"])

    return held.mapInArrow(batches, "items array<int>")


def circumstance_patterns(incidents: DataFrame, least_share: float = 0.01, least_rows: int = 20) -> DataFrame:
    """Every set of two or more circumstances held together by at least ``least_share`` of all rows and ``least_rows`` rows.

    ``incidents`` has ``crm_cd_desc``, ``weapon_desc``, ``vict_sex`` and ``mocodes`` beside the typed columns. ``lift`` says how many
    times as often as by chance the set occurs. Sets are grown from frequent ones alone, in prefix trees that hold equal rows
    once and are spread over the cluster by circumstance.
    """
    named = [F.concat(F.lit(f"{name}="), column) for name, column in CIRCUMSTANCES.items()]
    named.append(F.concat(F.lit("period="), day_part("time_hhmm")))
    methods = F.transform(F.coalesce(method_codes("mocodes"), F.array().cast("array<string>")), lambda code: F.concat(F.lit("mo="), code))
    held = incidents.select(F.concat(F.array_compact(F.array(*named)), methods).alias("items"))
    folder, written = new_run_folder(incidents.sparkSession, "circumstances"), Observation()
    held = write_parquet(held.observe(written, F.count("*").alias("rows")), f"{folder}/held")
    total = written.get["rows"]
    least = max(math.ceil(Fraction(str(least_share)) * total), least_rows, 1)
    # A row holds few circumstances and each of these has its share of all rows, so there are few.
    single = held.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("freq")).where(F.col("freq") >= least).collect()
    # Half a row less, so that rounding never asks for a row more.
    support = min((least - 0.5) / max(total, 1), 1.0)
    # The trees' input is held until the sets are written: they are grown only then, and would be grown from the texts again.
    # It is held on disk, which leaves memory to the trees; numbers take a fraction of the texts' room.
    numbered = _numbered(held, [row["item"] for row in single]).persist(StorageLevel.DISK_ONLY)
    try:
        frequent = FPGrowth(itemsCol="items", minSupport=support).fit(numbered).freqItemsets.where((F.col("freq") >= least) & (F.size("items") > 1))
        frequent = write_parquet(frequent, f"{folder}/frequent")
    finally:
        numbered.unpersist()
    names, counts = (F.lit([row[name] for row in single]).cast(kind) for name, kind in (("item", "array<string>"), ("freq", "array<bigint>")))
    by_chance = F.aggregate("items", F.lit(1.0), lambda share, item: share * F.get(counts, item) / total)
    return frequent.select(
        F.array_sort(F.transform("items", lambda item: F.get(names, item))).alias("circumstances"), F.col("freq").alias("incident_count"),
        (F.col("freq") / total / by_chance).alias("lift"),
    )
