"""The stages together: each works on what the one before kept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: A made-up credential.
SECRET = "password=notarealsecret1"


@pytest.mark.parametrize("case", ["small", "odd", "empty"])
def test_stages_keep_the_columns(spark, small_dir, odd_docs, case):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet") if case == "small" else odd_docs
    if case == "small":  # one document holds a secret and one column has a name that operators use
        docs = docs.withColumn("text", F.when(F.col("doc_id") == 7, F.concat("text", F.lit(f" {SECRET}")))
                               .otherwise(F.col("text")))
    docs = (docs.limit(0) if case == "empty" else docs).withColumn("findings", F.lit(1)).withColumn("rate", F.lit(None))
    before = docs
    for name, function in corpus_pipeline.STAGES[:-1]:
        after = function(spark, before, small_dir)
        assert after.columns == docs.columns, name
        assert name == "source mixing" or after.count() <= before.count()
        assert after.select("doc_id").subtract(before.select("doc_id")).isEmpty()
        before = after
    texts = [r.text for r in before.select("text").collect()]
    assert not any(SECRET in (text or "") for text in texts)
    last = corpus_pipeline.STAGES[-1][1](spark, before, small_dir).collect()
    assert sorted(r.decoded for r in last) == sorted(text or "" for text in texts)


def test_run_applies_all_stages(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir)
    assert rows.columns == ["doc_id", "token_ids", "decoded"] and not rows.isEmpty()
