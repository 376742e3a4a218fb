"""Data-quality reports against reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from statmart.plans import quality as Q

CASES = [
    (Q.run_dedupe_observations, Q.DEDUPE_OBSERVATIONS_SQL, False),
    (Q.run_conflicting_duplicates, Q.CONFLICTING_DUPLICATES_SQL, False),
    (Q.run_series_attribute_drift, Q.SERIES_ATTRIBUTE_DRIFT_SQL, False),
    (Q.run_column_profile, Q.COLUMN_PROFILE_SQL, True),
    (Q.run_series_break_report, Q.SERIES_BREAK_REPORT_SQL, False),
]


@pytest.mark.parametrize("run, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_quality_query_matches_sql(spark, request, which, run, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(run(spark, tables), tables, sql, ordered=ordered)


def test_dedupe_counts_every_row(spark, odd_dir):
    from statmart.sources.lake import read_observations

    obs = read_observations(spark, odd_dir)
    result = Q.dedupe_observations(obs)
    assert result.agg({"copies": "sum"}).first()[0] == obs.count()
    assert result.where("copies > 1").count() > 0


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_confidentiality_profile(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(Q.run_confidentiality_profile(spark, tables), tables, Q.CONFIDENTIALITY_PROFILE_SQL,
                     share_cols=("withheld_pct",))
