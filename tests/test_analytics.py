"""Analytics queries against reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_rows

from statmart.plans import analytics as A

CASES = [
    (A.run_system_concentration_index, A.SYSTEM_CONCENTRATION_INDEX_SQL, ("top_share_pct",)),
    (A.run_channel_share_pivot, A.CHANNEL_SHARE_PIVOT_SQL,
     tuple(f"share_{c}" for c in ["WEB", "POS", "ATM", "MOB", "PAP", "ELE", "Z", "NONE", "OTHER"])),
    (A.run_average_transaction_value, A.AVERAGE_TRANSACTION_VALUE_SQL, ()),
    (A.run_scaled_country_totals, A.SCALED_COUNTRY_TOTALS_SQL, ()),
    (A.run_dimension_rollup, A.DIMENSION_ROLLUP_SQL, ()),
    (A.run_status_profile, A.STATUS_PROFILE_SQL, ()),
    (A.run_country_type_mix, A.COUNTRY_TYPE_MIX_SQL, ("share_pct",)),
    (A.run_moving_average_by_type, A.MOVING_AVERAGE_BY_TYPE_SQL, ()),
    (A.run_system_share_change, A.SYSTEM_SHARE_CHANGE_SQL, ("share_pct", "prev_share_pct", "change_pp")),
    (A.run_reporting_coverage, A.REPORTING_COVERAGE_SQL, ()),
    (A.run_country_rank_per_period, A.COUNTRY_RANK_PER_PERIOD_SQL, ()),
    (A.run_top_countries_per_period, A.TOP_COUNTRIES_PER_PERIOD_SQL, ()),
    (A.run_cumulative_country_totals, A.CUMULATIVE_COUNTRY_TOTALS_SQL, ()),
    (A.run_mart_consistency_check, A.MART_CONSISTENCY_CHECK_SQL, ()),
    (A.run_total_vs_parts, A.TOTAL_VS_PARTS_SQL, ()),
    (A.run_yoy_growth_by_type, A.YOY_GROWTH_BY_TYPE_SQL, ("growth_pct",)),
]


@pytest.mark.parametrize("run, sql, shares", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_query_matches_sql(spark, request, which, run, sql, shares):
    tables = request.getfixturevalue(which)
    assert_same_rows(run(spark, tables), tables, sql, share_cols=shares)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_distinct_series_within_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r[0], r[1]): r[2] for r in A.run_approx_distinct_series(spark, tables).collect()}
    _, exact = duckdb_rows(tables, f"""
        SELECT REF_AREA, TIME_PERIOD, count(DISTINCT KEY) FROM observations WHERE {A.PRESENT} GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for area, period, n in exact:
        assert abs(got[(area, period)] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_quantiles_rank_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r[0], r[1]): r for r in A.run_approx_value_quantiles(spark, tables).collect()}
    _, groups = duckdb_rows(tables, f"""
        SELECT TYP_TRNSCTN, UNIT_MEASURE, list(OBS_VALUE ORDER BY OBS_VALUE) FROM observations
        WHERE {A.PRESENT} GROUP BY 1, 2""")
    assert len(got) == len(groups)
    import math
    for t, u, values in groups:
        row = got[(t, u)]
        n = len(values)
        assert row["n_values"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
