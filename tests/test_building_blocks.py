"""Single steps against reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from statmart.plans import building_blocks as B

CASES = [
    (B.run_parquet_sink, B.PARQUET_SCAN_SQL),
    (B.run_verified_write, B.PARQUET_SCAN_SQL),
    (B.run_table_overwrite, B.PARQUET_SCAN_SQL),
    (B.run_codelist_sink, B.CODELIST_FLATTEN_SQL),
    (B.run_null_tokens, B.NULL_TOKENS_SQL),
    (B.run_typed_cast, B.TYPED_CAST_SQL),
    (B.run_share_pct, B.SHARE_PCT_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_step_matches_sql(spark, request, which, run, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(run(spark, tables), tables, sql, share_cols=("share_pct",) if run is B.run_share_pct else ())


def test_sink_replaces_its_last_copy(spark, small_dir, odd_dir):
    B.run_parquet_sink(spark, small_dir)
    assert_same_rows(B.run_parquet_sink(spark, odd_dir), odd_dir, B.PARQUET_SCAN_SQL)
