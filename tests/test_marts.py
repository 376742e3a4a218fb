"""Dashboard marts against reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from statmart.plans import marts

CASES = [
    (marts.run_eu_trend, marts.EU_TREND_SQL, ()),
    (marts.run_country_map, marts.COUNTRY_MAP_SQL, ()),
    (marts.run_online_shift, marts.ONLINE_SHIFT_SQL, ("share_pct",)),
    (marts.run_system_dominance, marts.SYSTEM_DOMINANCE_SQL, ("share_pct",)),
    (marts.run_country_share, marts.COUNTRY_SHARE_SQL, ("share_pct",)),
    (marts.run_type_share, marts.TYPE_SHARE_SQL, ("share_pct",)),
    (marts.run_volume_by_type, marts.VOLUME_BY_TYPE_SQL, ()),
]


@pytest.mark.parametrize("run, sql, shares", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_mart_matches_sql(spark, request, which, run, sql, shares):
    tables = request.getfixturevalue(which)
    n = assert_same_rows(run(spark, tables), tables, sql, share_cols=shares)
    assert n > 0


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_top_countries_order(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(marts.run_top_countries(spark, tables), tables, marts.TOP_COUNTRIES_SQL, ordered=True)
