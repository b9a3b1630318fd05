"""Small hand-built inputs. Every value here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from beatlens.sources.exports import REPORT_COLUMNS

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in REPORT_COLUMNS])


def raw_export(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw export with every column as text; unspecified columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in REPORT_COLUMNS) for r in rows], RAW_SCHEMA)


def report(dr_no: str, date_occ: str | None = "03/01/2015 12:00:00 AM", **fields) -> dict:
    base = {"dr_no": dr_no, "date_rptd": date_occ, "date_occ": date_occ}
    base.update(fields)
    return base


def stations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Typed stations from (fid, division, prec, lat, lon) tuples."""
    schema = StructType([
        StructField("fid", LongType()), StructField("division", StringType()), StructField("address", StringType()),
        StructField("prec", LongType()), StructField("lat", DoubleType()), StructField("lon", DoubleType()),
    ])
    return spark.createDataFrame([(f, d, f"{f} MAIN ST", p, la, lo) for f, d, p, la, lo in rows], schema)
