"""How likely open cases are to end in an arrest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.labels import is_arrest
from beatlens.operators.alike import join_alike
from beatlens.sources.storage import new_run_folder, write_parquet

OPEN_STATUS = "IC"
# What arrests may depend on, from the most to the least telling.
DETAILS = ("crm_cd", "weapon_code", "premise", "area_id")
# How many rows the estimate without a detail may weigh against the rows that share it.
WEIGHTS = (0.25, 1.0, 4.0, 16.0, 64.0, 256.0, 1024.0, 4096.0, 1e9)


def _estimate(before: str, hits: Column, rows: Column, weight: Column) -> Column:
    return (weight * F.col(before) + hits) / (weight + rows)


def _chances(rows: DataFrame, learned: Column, folder: str) -> DataFrame:
    """``probability`` of an arrest for each combination of details in ``rows``, from the ``learned`` rows alone.

    The arrest share of rows alike in all details so far is drawn towards the estimate from one detail fewer. How strongly
    is chosen anew for each detail: as predicts each learned row best from all others. So a detail that says nothing changes
    nothing. Combinations that were never seen keep the estimate from fewer details. NULL without learned rows. Repeated rows
    are learned once: a row must not be predicted from its own copy.
    """
    distinct = rows.select("incident_id", *DETAILS, "arrested", "closed", "earlier").distinct()
    counted = distinct.groupBy(*DETAILS).agg(F.count_if(learned).alias("n"), F.count_if(learned & F.col("arrested")).alias("hits"))
    counts = write_parquet(counted, f"{folder}/counts")
    total, hits = counts.agg(F.sum("n"), F.sum("hits")).first()
    if not total:
        return counts.select(*DETAILS, F.lit(None).cast("double").alias("probability"))
    # Estimates from all rows, from all but one that ended in an arrest, and from all but one that didn't.
    known = {"chance": (hits + 0.5) / (total + 1), "without_hit": (hits - 0.5) / total, "without_miss": (hits + 0.5) / total}
    estimates = None
    for depth in range(1, len(DETAILS) + 1):
        details = DETAILS[:depth]
        groups = counts.groupBy(*details).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        if estimates is None:
            groups = groups.withColumns({name: F.lit(value) for name, value in known.items()})
        else:
            groups = join_alike(groups, estimates, details[:-1])
        others = F.greatest(F.col("n") - 1, F.lit(0))
        after = lambda weight: {
            "chance": _estimate("chance", F.col("hits"), F.col("n"), weight),
            "without_hit": _estimate("without_hit", F.col("hits") - 1, others, weight),
            "without_miss": _estimate("without_miss", F.col("hits"), others, weight),
        }
        tried = groups.withColumn("weight", F.explode(F.lit(list(WEIGHTS))))
        tried = tried.withColumns({f"tried_{name}": value for name, value in after(F.col("weight")).items()})
        error = F.col("hits") * F.pow(1 - F.col("tried_without_hit"), 2) + (F.col("n") - F.col("hits")) * F.pow("tried_without_miss", 2)
        best = after(F.lit(tried.groupBy("weight").agg(F.sum(error).alias("error")).orderBy("error", "weight").first().weight))
        estimates = write_parquet(groups.select(*details, *[value.alias(name) for name, value in best.items()]), f"{folder}/details-{depth}")
    return estimates.select(*DETAILS, F.col("chance").alias("probability"))


def arrest_likelihood(incidents: DataFrame) -> DataFrame:
    """The chance of an arrest for every open row, and for every closed row of the latest year, to show how good the chances are.

    ``incidents`` has ``crm_cd`` and ``status`` beside the typed columns. Rows of the latest year (part ``test``) are judged from rows
    closed before it, open ones from all closed rows. Rows without a status are neither. Details are counted before
    anything is joined, so the model grows with their combinations, not with the rows.
    """
    folder = new_run_folder(incidents.sparkSession, "arrest_likelihood")
    latest = incidents.agg(F.max(F.year("reported_on"))).first()[0]
    year = F.coalesce(F.year("reported_on"), F.lit(latest).cast("int"))
    rows = incidents.where(F.col("status").isNotNull()).select(
        "incident_id", "export", *DETAILS, (F.col("status") != OPEN_STATUS).alias("closed"), is_arrest("status").alias("arrested"),
        F.coalesce(F.year("reported_on") == F.lit(latest), F.lit(False)).alias("last_year"), (year < F.lit(latest)).alias("earlier"),
    )
    parts = []
    for part, judged, learned in (
        ("open", ~F.col("closed"), F.col("closed")), ("test", F.col("closed") & F.col("last_year"), F.col("closed") & F.col("earlier")),
    ):
        arrested = F.when(F.col("closed"), F.col("arrested")).alias("arrested")
        scored = join_alike(rows.where(judged), _chances(rows, learned, f"{folder}/{part}"), DETAILS)
        parts.append(scored.select("incident_id", "export", F.lit(part).alias("part"), arrested, "probability"))
    return parts[0].unionByName(parts[1])
