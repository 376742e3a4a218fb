"""Published tables: bounded storage, kept versions, checked contents, several tables in one step."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statmart.sinks import tables as sink


def values(df):
    return sorted(r[0] for r in df.collect())


def files_of(spark, table):
    root = Path(sink.table_root(spark, table).removeprefix("file:"))
    return [path for path in root.rglob("*") if path.is_file()]


def test_storage_does_not_grow_and_readers_are_not_disturbed(spark):
    taken = []
    for i in range(10):
        earlier = sink.read_published(spark, "ring_probe") if i else None
        sink.replace_table(spark.range(1000 + i, 1100 + i, numPartitions=2), "ring_probe")
        if earlier:
            assert values(earlier) == list(range(999 + i, 1099 + i))
        assert values(sink.read_published(spark.newSession(), "ring_probe")) == list(range(1000 + i, 1100 + i))
        taken.append(len(files_of(spark, "ring_probe")))
    assert max(taken[3:]) == taken[3]


def test_a_table_can_be_made_from_itself(spark):
    for i in range(6):
        new = spark.range(i, i + 1)
        sink.replace_table(sink.read_published(spark, "self_probe").union(new) if i else new, "self_probe")
    assert values(sink.read_published(spark, "self_probe")) == list(range(6))


def test_labelled_versions_are_kept_and_restored(spark):
    def state():
        labels = sink.kept_versions(spark, "label_probe")
        return [(label, values(sink.read_version(spark.newSession(), "label_probe", label))) for label in labels]

    for i in range(5):
        sink.replace_table(spark.range(i, i + 1), "label_probe", label=f"v{i}", keep=3)
    assert state() == [("v4", [4]), ("v3", [3]), ("v2", [2])]
    sink.replace_table(spark.range(40, 41), "label_probe", label="v4", keep=3)
    assert state() == [("v4", [40]), ("v3", [3]), ("v2", [2])]
    sink.restore_version(spark, "label_probe", "v2")
    assert state() == [("v2", [2]), ("v4", [40]), ("v3", [3])]
    assert values(sink.read_published(spark, "label_probe")) == [2]
    sink.replace_table(spark.range(5, 6), "label_probe", label="v5", keep=3)
    assert state() == [("v5", [5]), ("v2", [2]), ("v4", [40])]
    with pytest.raises(ValueError, match="v3"):
        sink.read_version(spark, "label_probe", "v3")


def test_a_changed_cell_fails_the_check(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", None), (2, None, 1.5), (2, None, 1.5)], "k long, t string, v double")
    good = rows.agg(*sink._figures(rows)).first().asDict()
    for name, changed in {
        "same": rows.orderBy(F.desc("k")), "cell": rows.withColumn("t", F.when(F.col("k") == 1, "b")),
        "moved": rows.select("k", F.col("t"), F.when(F.col("k") == 1, 1.5).alias("v")), "short": rows.limit(2),
    }.items():
        changed.write.parquet(f"{tmp_path}/{name}")
        if name == "same":
            sink.check_written(spark, rows.schema, f"{tmp_path}/{name}", good)
        else:
            with pytest.raises(sink.WriteVerificationError):
                sink.check_written(spark, rows.schema, f"{tmp_path}/{name}", good)


def test_several_tables_change_together(spark, monkeypatch):
    names = ["joint_a", "joint_b", "joint_c"]
    for i in range(6):
        sink.replace_tables({name: spark.range(i, i + 1) for name in names})
    sink.replace_table(spark.range(50, 51), "joint_b")
    write, seen = sink.write_verified, []

    def stop_at_third(df, location, **options):
        seen.append(location)
        if len(seen) == 3:
            raise KeyboardInterrupt("simulated stop")
        return write(df, location, **options)

    monkeypatch.setattr(sink, "write_verified", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        sink.replace_tables({name: spark.range(9, 10) for name in names})
    monkeypatch.undo()
    assert [values(sink.read_published(spark.newSession(), name)) for name in names] == [[5], [50], [5]]
    sink.replace_tables({name: spark.range(9, 10) for name in names})
    assert [values(sink.read_published(spark.newSession(), name)) for name in names] == [[9], [9], [9]]
