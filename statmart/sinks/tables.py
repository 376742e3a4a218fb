"""Verified, all-or-nothing table replacement.

A table is replaced in three steps:

1. **write** the new contents as Parquet into a folder that no readable version
   uses, counting and hashing the rows on the executors with ``DataFrame.observe``
   while writing;
2. **audit** by reading the folder back and comparing its rows with these figures;
3. **publish** by one small pointer file that names the current folder
   (or, for a partitioned table, the folder of every partition), then pointing
   the catalog table at it. Readers see either the old or the new version,
   never a partial one. One pointer can publish several tables in one step.

The pointer files live beside the data, so a table outlasts the session that
published it: :func:`read_published` and :func:`is_published` enter it in the
catalog of any session that shares the storage. A table has one writer at a time.

A table that is replaced whole has a few folders, which its versions use in turn, as its
pointers do. So storage doesn't grow with the number of publications, and a reader of the
current version, or of an earlier one that is kept, isn't disturbed by the next. Updates of
single partitions write new folders; removing those that are no longer in use is a retention task
of the operator of the warehouse.

A failed or short write leaves the published table untouched. After the last failed attempt the error is raised.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmart.session import warehouse_root

log = logging.getLogger("statmart.sinks")

COLUMN_LIST = "array<struct<name: string, type: string>>"
POINTER_COLUMNS = (f"table_name string, version bigint, location string, columns {COLUMN_LIST}, partition_by string, "
                   "partitions map<string, string>, applied string, label string, turn bigint, "
                   f"kept array<struct<label: string, location: string, columns: {COLUMN_LIST}>>")
#: Folder, beside the tables, of pointers that publish several tables.
SHARED_POINTERS = "_together"
#: Versions of a table that stay readable, the current one included, unless a job asks for more.
KEPT_VERSIONS = 2
#: Pointer files are written to so many folders in turn; all but the newest are out of use.
POINTER_FOLDERS = 4
VERSION_PROPERTY = "statmart.version"


class WriteVerificationError(RuntimeError):
    """The rows read back differ from the rows written."""


def table_root(spark: SparkSession, table: str) -> str:
    """Folder holding every version of a published table."""
    return f"{warehouse_root(spark)}/statmart/{table}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in df.schema]


def _pointer(spark: SparkSession, table: str) -> Row | None:
    """The newest pointer of a table, its own or one shared with other tables; None when it was never published."""
    root = f"{warehouse_root(spark)}/statmart"
    try:
        # A pointer that is out of use can be written over while this one is read.
        pointers = spark.read.schema(POINTER_COLUMNS).options(recursiveFileLookup=True, ignoreMissingFiles=True).json(
            f"{root}/{{{table}/pointers,{SHARED_POINTERS}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return pointers.where(F.coalesce("table_name", F.lit(table)) == table).orderBy(F.desc("version")).first()


def _enter(spark: SparkSession, table: str, pointer: Row, changed: set[str] | None = None) -> None:
    """Make the catalog entry of ``table`` match ``pointer``.

    ``changed`` names the partitions that differ from the entry; by default all are set.
    The entry is external: replacing it never touches files.
    """
    quoted = _quote(table)
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(table.rsplit('.', 1)[0])}")
    columns = [(c["name"], c["type"]) for c in pointer["columns"]]
    exists = spark.catalog.tableExists(table)
    if exists and sorted(_columns(spark.table(quoted))) != sorted(columns):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"table {table} has other columns and was not published by this library")
        spark.sql(f"DROP TABLE {quoted}")
        exists = False
    by = pointer["partition_by"]
    if not exists:
        declared = ", ".join(f"`{name}` {kind}" for name, kind in columns)
        partitioned = f"PARTITIONED BY (`{by}`)" if by else ""
        spark.sql(f"CREATE TABLE {quoted} ({declared}) USING parquet {partitioned} LOCATION '{pointer['location']}'")
        changed = None
    elif not by:
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{pointer['location']}'")
    if by:
        current = pointer["partitions"] or {}
        known = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {quoted}").collect()}
        for value in sorted(known - set(current)):
            spark.sql(f"ALTER TABLE {quoted} DROP IF EXISTS PARTITION (`{by}`={value})")
        for value in sorted(set(current) & known if changed is None else changed & known):
            spark.sql(f"ALTER TABLE {quoted} PARTITION (`{by}`={value}) SET LOCATION '{current[value]}'")
        added = " ".join(f"PARTITION (`{by}`={value}) LOCATION '{current[value]}'"
                         for value in sorted(set(current) - known))
        if added:
            spark.sql(f"ALTER TABLE {quoted} ADD {added}")
    spark.sql(f"ALTER TABLE {quoted} SET TBLPROPERTIES ('{VERSION_PROPERTY}' = '{pointer['version']}')")
    spark.sql(f"REFRESH TABLE {quoted}")


def _publish(spark: SparkSession, pointers: dict[str, dict], changed: set[str] | None = None) -> None:
    """Make new versions current with one pointer file, so in one step, then update the catalog.

    ``pointers`` has the location, columns and other fields of each table's new version.
    """
    before = {table: _pointer(spark, table) for table in pointers}
    turn = 1 + max((b["turn"] or 0 for b in before.values() if b), default=0)
    rows = []
    for table, fields in pointers.items():
        old = before[table]
        fields = {"table_name": table, "version": old["version"] + 1 if old else 1,
                  "turn": turn if len(pointers) > 1 else old and old["turn"]} | fields
        rows.append(tuple(fields.get(name) for name in spark.createDataFrame([], POINTER_COLUMNS).columns))
    entered = {table: b is not None and _is_entered(spark, table, b) for table, b in before.items()}
    written = spark.createDataFrame(rows, POINTER_COLUMNS)
    if len(pointers) > 1:
        group = hashlib.sha256("\n".join(sorted(pointers)).encode()).hexdigest()[:16]
        folder = f"{warehouse_root(spark)}/statmart/{SHARED_POINTERS}/{group}/{turn % POINTER_FOLDERS}"
    else:
        folder = f"{table_root(spark, *pointers)}/pointers/{rows[0][1] % POINTER_FOLDERS}"
    written.coalesce(1).write.mode("overwrite").json(folder)
    for row in written.collect():
        _enter(spark, row["table_name"], row, changed if entered[row["table_name"]] else None)


def _is_entered(spark: SparkSession, table: str, pointer: Row) -> bool:
    if not spark.catalog.tableExists(table):
        return False
    shown = spark.sql(f"SHOW TBLPROPERTIES {_quote(table)} ('{VERSION_PROPERTY}')").first()
    return shown["value"] == str(pointer["version"])


def is_published(spark: SparkSession, table: str) -> bool:
    """Whether any session published ``table``; its current version is then in this session's catalog."""
    pointer = _pointer(spark, table)
    if pointer is None:
        return spark.catalog.tableExists(table)
    if not _is_entered(spark, table, pointer):
        _enter(spark, table, pointer)
    return True


def version_of(spark: SparkSession, table: str) -> int:
    """Number of the current version of a published table; 0 when it was never published."""
    pointer = _pointer(spark, table)
    return pointer["version"] if pointer else 0


def last_applied(spark: SparkSession, table: str) -> str | None:
    """The change that the current version of ``table`` was written for, if its writer named one."""
    pointer = _pointer(spark, table)
    return pointer["applied"] if pointer else None


def _figures(df: DataFrame) -> list[Column]:
    """Number of rows, and a digest that changes with any cell but not with the rows' order."""
    cells = [F.to_json(f.name) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in df.schema]
    row = F.xxhash64(*cells, *[cell.isNull() for cell in cells])
    return [F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("digest")]


def check_written(spark: SparkSession, schema: StructType, location: str, expected: dict) -> None:
    """Read ``location`` back and compare it with the figures taken while writing."""
    stored = spark.read.schema(schema).parquet(location).select(*[f"`{name}`" for name in schema.names])
    found = stored.agg(*_figures(stored)).first().asDict()
    if found["rows"] != expected["rows"]:
        raise WriteVerificationError(f"{location}: wrote {expected['rows']} rows, read back {found['rows']}")
    if found["digest"] != expected["digest"]:
        raise WriteVerificationError(f"{location}: the rows read back differ from those written")


def write_verified(df: DataFrame, location: str, partition_by: list[str] | None = None, reuse: bool = False) -> int:
    """Write ``df`` as Parquet to ``location`` and check the rows read back.

    The location must be new, unless ``reuse`` allows to write over an out-of-use version.
    """
    observation = Observation()
    observed = df.observe(observation, *_figures(df))
    writer = observed.write.mode("overwrite" if reuse else "errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # zstd takes half the room that Spark's default does for long text rows.
    writer.options(partitionOverwriteMode="static", compression="zstd").save(location)
    written = observation.get
    check_written(df.sparkSession, df.schema, location, written)
    return int(written["rows"])


def _versions(pointer: Row | None) -> list[Row]:
    """Readable versions of a table, the current one first."""
    return [pointer, *(pointer["kept"] or [])] if pointer else []


def replace_tables(frames: dict[str, DataFrame], attempts: int = 3, applied: str | None = None,
                   label: str | None = None, keep: int = KEPT_VERSIONS) -> dict[str, int]:
    """Replace several catalog tables in one step; returns the number of rows written to each.

    Up to ``attempts`` tries for each table; readers get the new versions only after
    all of them are verified. ``applied`` names the change that these versions make (see :func:`last_applied`), so a
    job that adds to a table can tell after a stop whether it already did. The ``keep`` latest
    versions stay readable; a version replaces an earlier one of the same ``label``.
    """
    spark = next(iter(frames.values())).sparkSession
    pointers, rows = {}, {}
    for table, df in frames.items():
        versions = _versions(_pointer(spark, table))[:keep]
        in_use = {version["location"] for version in versions}
        location = next(x for i in range(keep + 1) if (x := f"{table_root(spark, table)}/slot-{i}") not in in_use)
        last_error: Exception | None = None
        for attempt in range(1, attempts + 1):
            try:
                rows[table] = write_verified(df, location, reuse=True)
                break
            except Exception as error:  # retried, raised after the last attempt
                last_error = error
                log.warning("writing %s failed (attempt %d of %d): %s", table, attempt, attempts, error)
        else:
            raise RuntimeError(f"giving up on table {table} after {attempts} attempts") from last_error
        kept = [(v["label"], v["location"], v["columns"]) for v in versions if label is None or v["label"] != label]
        pointers[table] = {"location": location, "columns": _columns(df), "applied": applied, "label": label,
                           "kept": kept[:keep - 1]}
    _publish(spark, pointers)
    for table, n in rows.items():
        log.info("replaced table %s with %d rows at %s", table, n, pointers[table]["location"])
    return rows


def replace_table(df: DataFrame, table: str, attempts: int = 3, applied: str | None = None,
                  label: str | None = None, keep: int = KEPT_VERSIONS) -> int:
    """Replace catalog table ``table`` with ``df``, see :func:`replace_tables`; returns the number of rows written."""
    return replace_tables({table: df}, attempts, applied, label, keep)[table]


def kept_versions(spark: SparkSession, table: str) -> list[str | None]:
    """Labels of the readable versions of a table, the current one first."""
    return [version["label"] for version in _versions(_pointer(spark, table))]


def read_version(spark: SparkSession, table: str, label: str) -> DataFrame:
    """A kept version of a table by its label, whichever session published it."""
    for version in _versions(_pointer(spark, table)):
        if version["label"] == label:
            schema = ", ".join(f"`{c['name']}` {c['type']}" for c in version["columns"])
            return spark.read.schema(schema).parquet(version["location"])
    raise ValueError(f"table {table} keeps no version {label}")


def restore_version(spark: SparkSession, table: str, label: str) -> None:
    """Make a kept version of a table the current one again; the others stay readable."""
    versions = _versions(_pointer(spark, table))
    wanted = next((version for version in versions if version["label"] == label), None)
    if wanted is None:
        raise ValueError(f"table {table} keeps no version {label}")
    others = [(v["label"], v["location"], v["columns"]) for v in versions if v is not wanted]
    _publish(spark, {table: {"location": wanted["location"], "columns": wanted["columns"], "label": label, "kept": others}})


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """Current version of a published table, whichever session published it."""
    is_published(spark, table)
    return spark.table(_quote(table))


def replace_partitions(df: DataFrame, table: str, partition_col: str, attempts: int = 3,
                       owned: list | None = None) -> int:
    """Replace only the partitions of ``table`` that ``df`` holds rows for; returns rows written.

    ``df`` is written, partitioned by the integer column ``partition_col``,
    into a fresh version folder and audited like :func:`replace_table`.
    Partitions ``df`` has no rows for keep their current data, so an update
    touching a few partitions rewrites only those. ``owned`` lists partition
    values the update is responsible for: those it writes no rows for are
    dropped from the table (their files stay). All partitions switch with one
    new pointer, so a stop leaves either all of them old or all of them new. A
    table without any rows is published empty.
    """
    spark = df.sparkSession
    root = table_root(spark, table)
    # Group rows by partition before writing, so each partition gets a few
    # well-sized files; adaptive execution splits a skewed partition's rows.
    grouped = df.hint("rebalance", partition_col)
    last_error: Exception | None = None
    for attempt in range(1, attempts + 1):
        location = f"{root}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        try:
            rows = write_verified(grouped, location, [partition_col])
        except Exception as error:  # retried below, raised after the last attempt
            last_error = error
            log.warning("writing %s failed (attempt %d of %d): %s", table, attempt, attempts, error)
            continue
        read_back = spark.read.schema(df.schema).parquet(location)
        written = {str(r[0]) for r in read_back.select(partition_col).distinct().collect()}
        before = _pointer(spark, table)
        partitions = dict(before["partitions"] or {}) if before else {}
        for value in {str(v) for v in owned or []} - written:
            partitions.pop(value, None)
        partitions |= {value: f"{location}/{partition_col}={value}" for value in written}
        _publish(spark, {table: {"location": location, "columns": _columns(df), "partition_by": partition_col,
                                 "partitions": partitions}}, written)
        log.info("replaced %d partitions of %s with %d rows at %s", len(written), table, rows, location)
        return rows
    raise RuntimeError(f"giving up on table {table} after {attempts} attempts") from last_error
