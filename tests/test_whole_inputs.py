"""Nothing is cut off or dropped: wide records, long fields, strict documents, folder tables, empty tables."""

from __future__ import annotations

import pytest

from statmart.plans import codelists, ingestion, marts
from statmart.schema import MART_TABLES
from statmart.sources.codelists import parsed_document
from statmart.sources.lake import read_extract_lines


@pytest.mark.parametrize("body", ['{"A": []} {"B": []}', '{"A": []} junk }', "{'A': []}", '{"A": []}, {"B": []}', "", "[]"])
def test_only_one_whole_document_is_accepted(spark, body):
    docs = spark.createDataFrame([(1, body)], "doc_id long, body string")
    assert codelists.json_codelist_scan(docs).isEmpty()


def test_last_list_of_a_repeated_name_counts(spark):
    body = '{"A": [{"code": "x", "description": "1"}], "B": [], "A": [{"code": "y", "description": "2"}]}'
    docs = spark.createDataFrame([(body,)], "body string")
    assert docs.select(parsed_document().alias("doc")).first().doc == {"A": [{"code": "y", "description": "2"}], "B": []}


def test_empty_landing_has_no_late_extracts(spark, small_dir):
    assert ingestion.late_arrival_report(read_extract_lines(spark, small_dir).limit(0)).isEmpty()


def test_marts_replace_their_tables(spark, small_dir):
    returned = marts.run_country_map(spark, small_dir)
    assert returned.count() == spark.table(MART_TABLES["country_map"]).count() > 0
