"""Every stage's decisions on small tables, and the whole run."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from quarry.llm.secrets import Words, redact
from tests.conftest import data_dir
from tests.llm.helpers import DOCUMENTS


def test_stages_keep_the_columns_and_follow_each_other(spark):
    tables = data_dir("sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    steps = [docs]
    for _, stage in pipeline.STAGES[:-1]:
        steps.append(stage(spark, steps[-1], tables).cache())
        assert steps[-1].schema.names == docs.schema.names
    ids = [{r.doc_id for r in s.select("doc_id").collect()} for s in steps]
    good = [i for i, q in labels.items() if q == 1 and i in ids[0]]
    bad = [i for i, q in labels.items() if q == 0 and i in ids[0]]
    assert sum(i in ids[1] for i in good) >= 0.98 * len(good) and sum(i in ids[1] for i in bad) <= 0.1 * len(bad)
    assert ids[1] > ids[2] > ids[3] == ids[4]
    texts = steps[4].select("text", "n_chars").collect()
    words = Words.of_vocabulary(pipeline.tokenizer_path())
    assert all(len(r.text) == r.n_chars and redact(r.text, words) == r.text for r in texts)
    packed = pipeline.pack_sequences(spark, steps[4], tables).collect()
    assert {r.doc_id for r in packed} == ids[4]
    for s in steps[1:]:
        s.unpersist()


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None), (1, "", "", "", 0), (2, "a b", "en", None, 3), (2, "a b", "en", None, 3),
                                       (3, "a B", None, "x", 3), (4, "w " * 60_000, "en", "x", 1)]])
def test_odd_rows_pass_every_stage(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for name, stage in pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, data_dir("sf0.001"))
        assert sorted(r.doc_id or 0 for r in docs.collect()) == ([0, 1, 2, 4] if rows else []), name


def test_whole_run(spark):
    packed = pipeline.run(spark, data_dir("sf0.001"))
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert packed.where("length <> size(ids)").count() == 0 and packed.count() > 0
