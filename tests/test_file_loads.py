"""Loads that start from files or corrections and end in published tables, vintages and the disclosure audit."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from statmart.plans import codelists, disclosure, ingestion, jobs, marts
from statmart.schema import CODELIST_TABLE, EXTRACT_TEXT_COLUMNS, LAKE_TABLE, QUARANTINE_TABLE, REJECTION_TABLE
from statmart.sinks import tables as sink
from statmart.sources.lake import read_extract_lines, read_observations

# Made-up cells of a line that fits all declared types.
GOOD = {"KEY": "s1", "TIME_PERIOD": "2020-S1", "TYP_INFO": "1", "DECIMALS": "0", "UNIT_MULT": "0", "OBS_VALUE": "1.5"}


def write_extract(folder, name: str, *rows: dict[str, str]) -> str:
    """A made-up CSV extract; its columns stand in reverse order in files with an even name."""
    columns = list(GOOD) if int(name) % 2 else list(GOOD)[::-1]
    lines = [",".join(columns), *[",".join((GOOD | row)[c] for c in columns) for row in rows]]
    (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return f"file://{folder}/{name}.csv"


def test_extract_files_to_lake(spark, tmp_path):
    urls = [write_extract(tmp_path, "1", {}, {"OBS_VALUE": "NA"}), write_extract(tmp_path, "2", {"KEY": "s2"}),
            write_extract(tmp_path, "3", {"KEY": "s3"}, {"UNIT_MULT": "broken"})]
    loaded = ingestion.load_extract_files(spark, urls[::-1])
    assert sorted(loaded.select("extract_id", "line_no", "KEY", "OBS_VALUE").collect()) == [
        (1, 2, "s1", 1.5), (1, 3, "s1", None), (2, 2, "s2", 1.5)]
    lake = sink.read_published(spark, LAKE_TABLE)
    assert lake.columns == EXTRACT_TEXT_COLUMNS and lake.count() == 3
    named = sink.read_published(spark, REJECTION_TABLE).select("extract_id", "column_name")
    assert [tuple(r) for r in named.collect()] == [(3, "UNIT_MULT")]

    with pytest.raises(Exception, match="404.csv"):
        ingestion.load_extract_files(spark, [urls[0], f"file://{tmp_path}/404.csv"])
    with pytest.raises(ValueError, match="its own"):
        ingestion.load_extract_files(spark, [urls[0], urls[0]])
    assert sink.read_published(spark, LAKE_TABLE).count() == 3


def test_rejected_export_leaves_the_lake(spark, tmp_path):
    good = write_extract(tmp_path, "1", {}, {"KEY": "s2"})
    assert ingestion.load_full_export(spark, good).count() == 2
    for bad, error in ((write_extract(tmp_path, "2", {"UNIT_MULT": "broken"}), "UNIT_MULT"), (f"file://{tmp_path}/404.csv", "404.csv")):
        with pytest.raises(Exception, match=error):
            ingestion.load_full_export(spark, bad)
    assert sorted(r.KEY for r in sink.read_published(spark, LAKE_TABLE).collect()) == ["s1", "s2"]


def test_codelist_files_to_table(spark, tmp_path):
    (tmp_path / "7.json").write_text('{"A": [{"code": "x", "code": "y", "description": "ö"}]}', encoding="utf-8")
    (tmp_path / "8.json").write_text('{"A": []} {"B": []}')
    assert [tuple(r) for r in codelists.load_codelist_files(spark, str(tmp_path)).collect()] == [(7, "A", 1, "y", "ö")]
    assert [tuple(r) for r in sink.read_published(spark, CODELIST_TABLE).collect()] == [("A", "y", "ö")]


def landing(spark, tmp_path):
    """Made-up extracts: 1 is valid, 2 and 3 have a bad cell each."""
    urls = [write_extract(tmp_path, "1", {}), write_extract(tmp_path, "2", {"KEY": "s2", "OBS_VALUE": "bad"}, {}),
            write_extract(tmp_path, "3", {"KEY": "s3", "TYP_INFO": "bad"})]
    ingestion.load_extract_files(spark, urls)
    return spark.createDataFrame([(2, 2, "OBS_VALUE", "7")],
                                 "extract_id long, line_no long, column_name string, new_text string")


def test_reload_moves_corrected_extracts_once(spark, tmp_path):
    corrections = landing(spark, tmp_path)
    for loaded in (2, 0):
        assert ingestion.reload_corrected_extracts(spark, corrections).count() == loaded
        lake = sink.read_published(spark, LAKE_TABLE).select("KEY", "OBS_VALUE").collect()
        assert sorted(lake) == [("s1", 1.5), ("s1", 1.5), ("s2", 7.0)]
        assert [r.extract_id for r in sink.read_published(spark, QUARANTINE_TABLE).collect()] == [3]


@pytest.mark.parametrize("stop_at", [LAKE_TABLE, QUARANTINE_TABLE])
def test_stopped_reload_loads_no_line_twice(spark, tmp_path, monkeypatch, stop_at):
    corrections = landing(spark, tmp_path)

    def stop(df, table, **kwargs):
        if table == stop_at:
            raise KeyboardInterrupt("simulated stop")
        return sink.replace_table(df, table, **kwargs)

    monkeypatch.setattr(ingestion, "replace_table", stop)
    with pytest.raises(KeyboardInterrupt):
        ingestion.reload_corrected_extracts(spark, corrections)
    monkeypatch.undo()
    assert ingestion.reload_corrected_extracts(spark, corrections).count() == 2
    assert sink.read_published(spark, LAKE_TABLE).count() == 3
    assert sink.read_published(spark, QUARANTINE_TABLE).count() == 1


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_vintages_and_disclosure_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(ingestion.eu_trend_vintages(read_extract_lines(spark, tables)), tables,
                     ingestion.EU_TREND_VINTAGES_SQL)
    assert_same_rows(disclosure.disclosure_audit(read_observations(spark, tables)), tables,
                     disclosure.DISCLOSURE_AUDIT_SQL)


def test_another_session_reads_the_published_marts(spark, odd_dir):
    jobs.publish_marts(read_observations(spark, odd_dir))
    assert_same_rows(marts.published_marts(spark.newSession()), odd_dir, marts.PUBLISHED_MARTS_SQL,
                     share_cols=("share_pct",))


def test_records_of_a_full_export_are_typed_once(spark, tmp_path, monkeypatch):
    from statmart.plans import ingestion
    from statmart.schema import LONG_COLUMNS, OBSERVATION_NAMES

    # A made-up export of one record.
    record = {c: "1" if c in LONG_COLUMNS else "" for c in OBSERVATION_NAMES} | {"OBS_VALUE": "2.5"}
    (tmp_path / "export.csv").write_text(",".join(record) + "\n" + ",".join(record.values()) + "\n")
    kept, real = [], ingestion.stored
    monkeypatch.setattr(ingestion, "stored", lambda df, label: kept.append(dict(df.dtypes)) or real(df, label))
    loaded = ingestion.load_full_export(spark, f"file://{tmp_path}/export.csv", "typed_once_probe").collect()
    assert [(r.OBS_VALUE, r.DECIMALS, r.KEY) for r in loaded] == [(2.5, 1, None)]
    assert [columns["OBS_VALUE"] for columns in kept] == ["double"]
