"""Cleaned marts, overdue feeds and kept mart versions against reference SQL."""

from __future__ import annotations

from datetime import datetime

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from statmart.plans import cleaned, feeds, retention

CASES = [
    (cleaned.run_cleaned_marts, cleaned.CLEANED_MARTS_SQL),
    (feeds.run_overdue_sources, feeds.OVERDUE_SOURCES_SQL),
    (retention.run_mart_version_retention, retention.KEPT_VINTAGES_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_query_matches_sql(spark, request, which, run, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(run(spark, tables), tables, sql)


def test_months_end_on_their_last_day(spark):
    start = datetime(2024, 1, 31, 23, 30)
    due = spark.createDataFrame([(start, 1), (start, 3), (start, None)], "t timestamp, n int").select(
        feeds.plus_months(F.col("t"), F.col("n"))).collect()
    assert [r[0] for r in due] == [datetime(2024, 2, 29, 23, 30), datetime(2024, 4, 30, 23, 30), None]
