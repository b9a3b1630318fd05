"""Plan shape: analyses stay in the JVM (no Python evaluation) and prune the scans they read."""

from __future__ import annotations

import re

import pytest

from tests.test_reference_sql import CASES

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF")
UDF_QUERIES = {"day_part_udf", "haversine_udf"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(CASES) - UDF_QUERIES - {"typed_incidents", "quarantine_bad_rows"}))
def test_no_python_in_plan(spark, sf0001, name):
    job, _ = CASES[name]
    plan = physical_plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", sorted(UDF_QUERIES))
def test_udf_queries_use_arrow(spark, sf0001, name):
    job, _ = CASES[name]
    plan = physical_plan(job(spark, sf0001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    job, _ = CASES["street_day_parts"]
    plan = physical_plan(job(spark, sf0001))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<time_occ:string,premis_desc:string>"}
