"""The corpus pipeline: every stage takes odd rows and empty tables, and its decisions take effect."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    text = lambda k: " ".join(f"w{(k * 31 + n * n) % 97}{n % 7}" for n in range(80))
    rows = [(k, text(k % 15), "en", f"s{k % 3}", 1) for k in range(20)] + [(90, None, None, None, None), (91, "", "en", None, 0), (None, text(40), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = corpus_pipeline.drop_low_quality(spark, docs, data_dir)
    assert kept.columns == docs.columns and kept.count() == 21
    single = corpus_pipeline.drop_near_duplicates(spark, kept, data_dir)
    assert {r.doc_id for r in single.collect()} <= {*range(15), None} and single.columns == docs.columns


def test_toxic_documents_are_dropped(spark, tmp_path):
    # The insult is made up for the test.
    text = lambda k: " ".join(f"w{(k * 31 + n * n) % 97}" for n in range(80)) + " grobnik" * (k % 3 == 0)
    docs = spark.createDataFrame([(k, text(k), "s") for k in range(120)], "doc_id long, text string, source string")
    spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {k for k in range(120) if k % 3}


def test_pipeline_packs_what_is_left(spark, data_dir):
    assert {r.doc_id for r in corpus_pipeline.run(spark, data_dir).collect()} <= {*range(15), None}


def test_rows_that_share_or_lack_an_id_are_told_apart(spark, data_dir):
    text = lambda k: " ".join(f"{k}v{(k * 17 + n * n) % 89}" for n in range(70))
    rows = [(7, text(0)), (7, text(0)), (7, text(1)), (-7, text(2)), (None, text(3)), (None, text(4)), (None, "a b"), (9, text(3))]
    docs = spark.createDataFrame([(k, t, "s") for k, t in rows], "doc_id long, text string, source string")
    found = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        found[name] = sorted(((r.doc_id, r.text) for r in stage(spark, docs, data_dir).collect()), key=str)
    clean = [row for row in rows if row != (None, "a b")]
    assert found["quality rules"] == sorted(clean, key=str)
    single = [(7, text(0)), (7, text(1)), (-7, text(2)), (9, text(3)), (None, text(4))]
    assert found["near-duplicates"] == sorted([*single, (None, "a b")], key=str)
    assert found["repeated passages"] == sorted([*single, (None, "a b")], key=str)
    # The mix is made of blocks of 128 words: all 492 words once, and the first 20 of a second round.
    assert not Counter(rows) - Counter(found["source mix"])
    assert sum(len(text.split()) for _, text in found["source mix"]) == 512


def test_every_stage_takes_an_empty_table(spark, data_dir):
    none = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    assert [stage(spark, none, data_dir).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
