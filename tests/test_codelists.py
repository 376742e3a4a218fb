"""Code-list parsing and label queries against reference SQL and a json-module brute force."""

from __future__ import annotations

import json

import pytest
from compare import assert_same_rows, duckdb_rows

from statmart.plans import codelists as C

CASES = [
    (C.run_ingest_codelists, C.INGEST_CODELISTS_SQL),
    (C.run_codelist_labels, C.CODELIST_LABELS_SQL),
    (C.run_codelist_history, C.CODELIST_HISTORY_SQL),
    (C.run_codelist_conflicts, C.CODELIST_CONFLICTS_SQL),
    (C.run_unknown_codes, C.UNKNOWN_CODES_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_codelist_query_matches_sql(spark, request, which, run, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(run(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_labelled_country_totals_order(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(C.run_labelled_country_totals(spark, tables), tables, C.LABELLED_COUNTRY_TOTALS_SQL,
                     ordered=True)


def _brute_force(body: str):
    """Lists of a document by the json module, or None when the document is rejected."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    if not all(isinstance(v, list) and all(isinstance(e, dict) for e in v) for v in doc.values()):
        return None
    return doc


# Made-up documents covering the shape rules.
MADE_UP_DOCS = [
    (1, '{"A": [{"code": "DE", "description": "Germany", "x": 1}, {"code": "N", "description": null}]}'),
    (2, "{}"),
    (3, '{"A": [{"code": "DE", "description": "Germ'),
    (4, '{"A": "not a list"}'),
    (5, '{"A": ["text"]}'),
    (6, "[1, 2]"),
    (7, '{"A": [{"code": "DE"}]}'),
    (8, '{"A": [], "B": [{"code": "\\u00d6", "description": " x "}]}'),
    (9, '{"A": [null]}'),
    (10, '{"A": [{"code": "a", "description": "b"}]} trailing'),
    (11, '  {\n  "A": [{"code": "a", "description": "b"}]\n}\n'),
]


@pytest.mark.parametrize("source", ["made_up", "odd_dir", "mid_dir"])
def test_json_scan_and_flatten_brute_force(spark, request, source):
    if source == "made_up":
        docs = spark.createDataFrame(
            [(d, 0, None, b) for d, b in MADE_UP_DOCS],
            "doc_id long, source_id long, published_at timestamp, body string")
        bodies = dict(MADE_UP_DOCS)
    else:
        tables = request.getfixturevalue(source)
        docs = spark.read.parquet(f"{tables}/codelist_docs.parquet")
        _, rows = duckdb_rows(tables, "SELECT doc_id, body FROM codelist_docs")
        bodies = dict(rows)
    scan_expected, flat_expected = set(), []
    for doc_id, body in bodies.items():
        doc = _brute_force(body)
        if doc is None:
            continue
        for name, items in doc.items():
            scan_expected.add((doc_id, name, tuple((e.get("code"), e.get("description")) for e in items)))
        if all("code" in e and "description" in e for items in doc.values() for e in items):
            for name, items in doc.items():
                for i, e in enumerate(items, 1):
                    flat_expected.append((doc_id, name, i, e["code"], e["description"]))
    scan = {(r[0], r[1], tuple((e["code"], e["description"]) for e in r[2]))
            for r in C.json_codelist_scan(docs).collect()}
    assert scan == scan_expected
    flat = sorted(tuple(r) for r in C.codelist_entries(docs).collect())
    assert flat == sorted(flat_expected)


def test_read_codelist_files(spark, tmp_path):
    for i, (_, body) in enumerate(MADE_UP_DOCS):
        (tmp_path / f"doc{i}.json").write_text(body, encoding="utf-8")
    from statmart.sources.codelists import read_codelist_files

    docs = read_codelist_files(spark, str(tmp_path))
    assert docs.count() == len(MADE_UP_DOCS)
    assert C.codelist_entries(docs).count() == 4
