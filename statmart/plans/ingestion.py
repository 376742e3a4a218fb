"""Loading fetched extract lines: validation reports, quarantine, the typed lake table,
revisions and reconciliation with the fetch manifest.

An extract is accepted only when every cell of every line fits its declared
type; otherwise it is rejected whole and its lines are set apart.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.operators.ordered import max_of_earlier
from statmart.operators.revisions import (
    PAIR,
    REVISION_ORDER,
    latest_by_series,
    latest_per_pair,
    pick_latest,
    without_revised,
)
from statmart.operators.typing import (
    LINE_ID,
    accepted_lines,
    distinct_lines,
    failing_cells,
    mark_failures,
    rejected_extract_ids,
    type_lines,
)
from statmart.plans.marts import EU_TREND_KEYS, eu_trend
from statmart.schema import (
    DOUBLE_COLUMNS,
    EXTRACT_TEXT_COLUMNS,
    LAKE_TABLE,
    LONG_COLUMNS,
    NULL_SPELLINGS,
    OBSERVATION_NAMES,
    QUARANTINE_TABLE,
    REJECTION_TABLE,
    RELOADED_TABLE,
)
from statmart.sinks.tables import last_applied, read_published, replace_table, version_of
from statmart.sources.csv_records import stored
from statmart.sources.lake import read_extract_lines, read_observations, read_table
from statmart.sources.url_source import extract_id_of, read_extract_urls

log = logging.getLogger("statmart.ingestion")


def accepted_typed_lines(lines: DataFrame, rejected: DataFrame | None = None, copies: bool = False) -> DataFrame:
    """Distinct lines of accepted extracts, typed: ids, fetched_at, 31 declared columns, COMMENT_DSET.

    ``rejected`` holds the ids of rejected extracts; by default they are found
    on the raw lines (repeats cannot change the verdict). ``copies`` keeps lines
    that landed twice, for results that repeats cannot change.
    """
    if rejected is None:
        rejected = rejected_extract_ids(mark_failures(lines))
    return accepted_lines(type_lines(lines if copies else distinct_lines(lines)), rejected)


def failure_report(marked: DataFrame) -> DataFrame:
    """Per extract and declared column of distinct marked lines: failing cells and one raw example."""
    return failing_cells(marked).groupBy("extract_id", "column_name").agg(
        F.count(F.lit(1)).alias("bad_cells"), F.min("raw_value").alias("example"))


def cast_failure_report(lines: DataFrame) -> DataFrame:
    """Per extract and declared column: the number of cells failing the type, and one raw example."""
    return failure_report(mark_failures(distinct_lines(lines)))


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Every failing cell of every rejected extract, with its raw text."""
    return failing_cells(mark_failures(distinct_lines(lines)))


def quarantined_lines(lines: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """All distinct lines of rejected extracts, unchanged, for correction and reload."""
    if rejected is None:
        rejected = rejected_extract_ids(mark_failures(lines))
    return distinct_lines(lines).join(F.broadcast(rejected), "extract_id", "left_semi")


def ingest_observations(lines: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """The accepted lines in the output shape: ids, 31 typed columns, COMMENT_DSET."""
    return accepted_typed_lines(lines, rejected).select(*LINE_ID, *EXTRACT_TEXT_COLUMNS)


def land(lines: DataFrame) -> DataFrame:
    """The distinct lines with their failing cells, written once to shared storage.

    Verdict, quarantine and lake table all come from this copy, so the source is read once.
    """
    return stored(mark_failures(distinct_lines(lines)), "landed_lines")


def report_rejections(landed: DataFrame, table: str = REJECTION_TABLE) -> DataFrame:
    """Write every rejected extract with each failing column to ``table``; return the extracts' ids.

    The report reads only the ids and failing cells of the landed lines.
    """
    rows = replace_table(failure_report(landed), table)
    if rows:
        log.warning("%d columns of rejected extracts fail their declared type; see table %s", rows, table)
    return F.broadcast(read_published(landed.sparkSession, table).select("extract_id").distinct())


def load_landed(landed: DataFrame, table: str = LAKE_TABLE, quarantine_table: str | None = QUARANTINE_TABLE) -> DataFrame:
    """Replace the lake table with the accepted ones of the landed lines; return these with their ids.

    When named, the quarantine table takes the lines of rejected extracts.
    """
    rejected = report_rejections(landed)
    if quarantine_table:
        replace_table(landed.join(rejected, "extract_id", "left_semi").drop("failures"), quarantine_table)
    accepted = type_lines(landed.join(rejected, "extract_id", "left_anti")).select(*LINE_ID, *EXTRACT_TEXT_COLUMNS)
    replace_table(accepted.select(*EXTRACT_TEXT_COLUMNS), table)
    return accepted


def load_lake(lines: DataFrame, table: str = LAKE_TABLE, quarantine_table: str | None = QUARANTINE_TABLE) -> DataFrame:
    """Load the distinct ``lines``, see :func:`load_landed`.

    They are landed first only where a quarantine needs their text as well. For the lake alone, reading
    the source again moves less than writing a copy of its long rows.
    """
    landed = land(lines) if quarantine_table else mark_failures(distinct_lines(lines))
    return load_landed(landed, table, quarantine_table)


def load_extract_files(spark: SparkSession, urls: list[str]) -> DataFrame:
    """Fetch CSV extracts from ``urls`` and replace the lake and quarantine tables with their lines.

    Every file is named ``<extract_id>.csv`` and fetched once, into shared
    storage; a URL that cannot be read fails the job before any table changes.
    A file with a failing cell is rejected whole and named, with its failing
    columns, in the rejection report. Returns the accepted lines.
    """
    ids = [extract_id_of(url) for url in urls]
    if None in ids or len(set(ids)) < len(ids):
        raise ValueError("every extract URL must end in its own <extract_id>.csv")
    # Every id names one file, so no line comes twice.
    return load_landed(stored(mark_failures(read_extract_urls(spark, urls)), "landed_lines"))


def load_full_export(spark: SparkSession, url: str, table: str = LAKE_TABLE) -> DataFrame:
    """Replace the lake table with the records of one CSV file that holds everything; return the table.

    The file may be larger than any machine's memory. Its columns are bound by its header, and
    a record has the declared columns only. If it can't be read, or a cell fails its declared type, the job fails, naming the
    failing columns, and the table stays as it was.
    """
    records = stored(type_lines(read_extract_urls(spark, [url])), "typed_records")
    failing = failure_report(records).groupBy("column_name").agg(
        F.sum("bad_cells").alias("bad_cells"), F.min("example").alias("example")).orderBy("column_name").collect()
    if failing:
        raise ValueError(f"{url} is rejected: " + "; ".join(
            f"{r['bad_cells']} cells of {r['column_name']} fail their type, such as {r['example']!r}" for r in failing))
    replace_table(records.select(*OBSERVATION_NAMES), table)
    return read_published(spark, table)


def apply_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Raw lines with the text of corrected cells replaced.

    ``corrections`` has extract_id, line_no, column_name and new_text (null
    empties the cell). Of several corrections of one cell the greatest text
    counts; those for lines or columns that don't exist change nothing.
    """
    fixes = corrections.groupBy(*LINE_ID).agg(*[
        F.max(F.when(F.col("column_name") == c, F.struct("new_text"))).alias(f"fix_{c}") for c in EXTRACT_TEXT_COLUMNS])
    corrected = {c: F.when(F.col(f"fix_{c}").isNotNull(), F.col(f"fix_{c}.new_text")).otherwise(F.col(c))
                 for c in EXTRACT_TEXT_COLUMNS}
    return lines.join(fixes, LINE_ID, "left").withColumns(corrected).select(*lines.columns)


def reload_corrected_extracts(spark: SparkSession, corrections: DataFrame) -> DataFrame:
    """Correct quarantined lines and move the extracts that are now valid into the lake table.

    Three tables change in turn: the lines to load, the lake, the quarantine.
    The lake's new version names the quarantine version it was made from. So a
    run after a stop in between sees that the lake has the lines and only takes
    their extracts out of quarantine; no line is loaded twice. Extracts that
    still fail stay in quarantine as they landed. Returns the lines loaded.
    """
    quarantined = read_published(spark, QUARANTINE_TABLE)
    change = f"{QUARANTINE_TABLE} {version_of(spark, QUARANTINE_TABLE)}"
    if last_applied(spark, LAKE_TABLE) != change:
        rows = replace_table(ingest_observations(apply_corrections(quarantined, corrections)), RELOADED_TABLE)
        if not rows:
            return read_published(spark, RELOADED_TABLE)
        added = read_published(spark, RELOADED_TABLE).select(*EXTRACT_TEXT_COLUMNS)
        replace_table(read_published(spark, LAKE_TABLE).unionByName(added), LAKE_TABLE, applied=change)
    loaded = read_published(spark, RELOADED_TABLE)
    replace_table(quarantined.join(loaded.select("extract_id").distinct(), "extract_id", "left_anti")
                  .select(*quarantined.columns), QUARANTINE_TABLE)
    return loaded


def latest_observation(lines: DataFrame) -> DataFrame:
    """Latest accepted value of every series period, by fetch time, then extract, then line."""
    typed = accepted_typed_lines(lines, copies=True).where(F.col("TIME_PERIOD").isNotNull())
    keep = ["OBS_VALUE", "OBS_STATUS", "fetched_at", "extract_id"]
    return latest_per_pair(typed, keep)


def revision_history(lines: DataFrame) -> DataFrame:
    """Per series period: versions, distinct values, first and last value and fetch time, change."""
    typed = accepted_typed_lines(lines).where(F.col("TIME_PERIOD").isNotNull())
    order = F.struct(*[F.col(c) for c in REVISION_ORDER])
    agg = typed.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("OBS_VALUE").alias("distinct_values"),
        F.min_by(F.struct("OBS_VALUE", "fetched_at"), order).alias("first"),
        F.max_by(F.struct("OBS_VALUE", "fetched_at"), order).alias("last"),
    )
    return agg.select(
        *PAIR, "versions", "distinct_values",
        F.col("first.OBS_VALUE").alias("first_value"),
        F.col("last.OBS_VALUE").alias("last_value"),
        F.col("first.fetched_at").alias("first_fetched"),
        F.col("last.fetched_at").alias("last_fetched"),
        (F.col("last.OBS_VALUE") - F.col("first.OBS_VALUE")).alias("change"),
    )


def upsert_observations(lake: DataFrame, lines: DataFrame) -> DataFrame:
    """The lake with the latest landed revision of each series period merged in.

    Which lines are the latest is found on their keys and stored; the long rows
    of lake and landing are then shuffled once each.
    """
    rejected = stored(rejected_extract_ids(mark_failures(lines)), "rejected_ids")
    typed = accepted_typed_lines(lines, rejected).where(F.col("TIME_PERIOD").isNotNull())
    latest = stored(latest_by_series(typed), "latest_by_series")
    return without_revised(lake.select(*OBSERVATION_NAMES), latest).unionByName(
        pick_latest(typed, latest).select(*OBSERVATION_NAMES))


def mart_revision_diff(lake: DataFrame, lines: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """eu_trend totals before and after merging the landed revisions, where they differ."""
    before = eu_trend(lake).withColumnRenamed("total_value", "before_value").alias("b")
    after = eu_trend(upsert_observations(lake, lines)).withColumnRenamed("total_value", "after_value").alias("a")
    cond = None
    for k in EU_TREND_KEYS:
        c = F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}"))
        cond = c if cond is None else cond & c
    joined = before.join(after, cond, "full")
    b, a = F.col("before_value"), F.col("after_value")
    same = b.isNotNull() & a.isNotNull() & (F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b)))
    return joined.where(~same).select(
        *[F.coalesce(f"b.{k}", f"a.{k}").alias(k) for k in EU_TREND_KEYS],
        b.alias("before_value"), a.alias("after_value"), (a - b).alias("delta"))


def eu_trend_vintages(lines: DataFrame) -> DataFrame:
    """The eu_trend mart as it stood at the end of every calendar month (UTC) in which lines were fetched.

    A line is current from the month of its fetch until the month in which the
    next line of its series and period was fetched. Values are first summed per
    pair of such months, so only few rows are repeated for the months between.
    A current line without a value adds nothing, even where an older one had one.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(F.unix_micros(F.col("fetched_at").cast("timestamp")) / 86_400_000_000).cast("int"))
    typed = accepted_typed_lines(lines, copies=True).where(F.col("TIME_PERIOD").isNotNull())
    revisions = Window.partitionBy(*PAIR).orderBy(*REVISION_ORDER)
    spans = (typed.withColumn("since", F.trunc(day, "month"))
             .withColumn("until", F.lead("since").over(revisions))
             .where("until IS NULL OR until > since")
             .groupBy(*EU_TREND_KEYS, "since", "until").agg(F.sum("OBS_VALUE").alias("value")))
    spans = stored(spans, "vintages")
    # The last line of a series and period in a month starts a span, so the starts are all vintages.
    months = F.array(*[F.lit(r.since) for r in spans.select("since").distinct().orderBy("since").collect()])
    current = F.filter(months.cast("array<date>"), lambda month: (month >= F.col("since")) & (
        F.col("until").isNull() | (month < F.col("until"))))
    return (spans.where("value IS NOT NULL").withColumn("vintage", F.explode(current))
            .groupBy("vintage", *EU_TREND_KEYS).agg(F.sum("value").alias("total_value")))


def extract_reconciliation(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Fetch manifest against landed lines: declared and landed counts, replays, status."""
    per_line = lines.groupBy("extract_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    landed = per_line.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("landed_lines"), F.sum("copies").alias("landing_rows"))
    m = manifest.select("extract_id", "http_status", "declared_rows", F.lit(True).alias("in_manifest"))
    joined = m.join(landed, "extract_id", "full")
    landed_lines = F.coalesce(F.col("landed_lines"), F.lit(0).cast("bigint"))
    status = (
        F.when(F.col("in_manifest").isNull(), "no_manifest")
        .when(F.col("http_status") != 200, "failed")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == landed_lines, "match")
        .otherwise("mismatch")
    )
    return joined.select(
        "extract_id", "http_status", "declared_rows", landed_lines.alias("landed_lines"),
        F.coalesce(F.col("landing_rows") - F.col("landed_lines"), F.lit(0).cast("bigint")).alias("replayed_lines"),
        status.alias("status"))


def late_arrival_report(lines: DataFrame, allowed_lateness_hours: int = 24) -> DataFrame:
    """Extracts whose fetch time lies before the watermark set by the extracts that arrived earlier.

    Extracts arrive in ascending extract_id; the watermark at an extract is the
    greatest fetch time of all earlier extracts minus the allowed lateness.
    Lines are first reduced to one row per extract; the running maximum over
    extracts then runs in parallel ranges (see ``max_of_earlier``).
    """
    per_line = lines.groupBy("extract_id", "line_no").agg(F.min("fetched_at").alias("fetched_at"))
    extracts = per_line.groupBy("extract_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("n_lines"))
    with_max = max_of_earlier(extracts, "extract_id", "fetched_at", "earlier_max")
    with_mark = with_max.withColumn(
        "watermark", F.col("earlier_max") - F.expr(f"INTERVAL {allowed_lateness_hours} HOURS"))
    delay = (F.unix_micros(F.col("watermark")) - F.unix_micros(F.col("fetched_at"))) / F.lit(3.6e9)
    return with_mark.where(F.col("fetched_at") < F.col("watermark")).select(
        "extract_id", "fetched_at", "watermark", delay.alias("delay_hours"), "n_lines")


def run_cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_failure_report(read_extract_lines(spark, tables_dir))


def run_quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all lines of rejected extracts in the quarantine table; return their failing cells."""
    lines = read_extract_lines(spark, tables_dir)
    replace_table(quarantined_lines(lines), QUARANTINE_TABLE)
    return quarantine_rows(lines)


def run_ingest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the lake and quarantine tables from the landed lines; return the accepted lines."""
    return load_lake(read_extract_lines(spark, tables_dir))


def run_latest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_observation(read_extract_lines(spark, tables_dir))


def run_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_history(read_extract_lines(spark, tables_dir))


def run_upsert_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the lake table with the observations after merging the landed revisions; return it."""
    merged = upsert_observations(read_observations(spark, tables_dir), read_extract_lines(spark, tables_dir))
    replace_table(merged, LAKE_TABLE)
    return read_published(spark, LAKE_TABLE)


def run_mart_revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_revision_diff(read_observations(spark, tables_dir), read_extract_lines(spark, tables_dir))


def run_eu_trend_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eu_trend_vintages(read_extract_lines(spark, tables_dir))


def run_extract_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_reconciliation(read_table(spark, tables_dir, "extract_manifest"),
                                  read_extract_lines(spark, tables_dir))


def run_late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(read_extract_lines(spark, tables_dir))


# Reference SQL (DuckDB dialect) over views named after the stored tables.
def _typed_lines_sql() -> str:
    """Distinct lines with missing-value spellings removed, typed, and a failure count."""
    from statmart.schema import DECLARED_TYPES

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_SPELLINGS)
    double_re = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|Infinity)"
    long_re = r"([+-]?[0-9]+)(\.0*)?"
    cleaned, typed, fails = [], [], []
    for c in EXTRACT_TEXT_COLUMNS:
        clean = f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"
        cleaned.append(f"{clean} AS {c}")
        if c in DOUBLE_COLUMNS:
            typed.append(f"CASE WHEN regexp_full_match({c}, '{double_re}') THEN TRY_CAST({c} AS DOUBLE) END AS {c}")
            fails.append(f"CASE WHEN {c} IS NOT NULL AND NOT regexp_full_match({c}, '{double_re}') THEN 1 ELSE 0 END")
        elif c in LONG_COLUMNS:
            typed.append(f"CASE WHEN regexp_full_match({c}, '{long_re}') "
                         f"THEN TRY_CAST(regexp_extract({c}, '{long_re}', 1) AS BIGINT) END AS {c}")
            fails.append(f"CASE WHEN {c} IS NULL OR NOT regexp_full_match({c}, '{long_re}') "
                         f"OR TRY_CAST(regexp_extract({c}, '{long_re}', 1) AS BIGINT) IS NULL THEN 1 ELSE 0 END")
        else:
            typed.append(c)
        assert c in DECLARED_TYPES or c == "COMMENT_DSET"
    return (
        "SELECT extract_id, line_no, fetched_at, " + ", ".join(typed) + ", " + " + ".join(fails) + " AS n_fail\n"
        "FROM (SELECT extract_id, line_no, fetched_at, " + ", ".join(cleaned) + "\n"
        "      FROM (SELECT DISTINCT ON (extract_id, line_no) * FROM extract_lines) d) c"
    )


TYPED_LINES_SQL = _typed_lines_sql()

ACCEPTED_LINES_SQL = f"""
SELECT * EXCLUDE (n_fail) FROM ({TYPED_LINES_SQL}) t
WHERE extract_id NOT IN (SELECT extract_id FROM ({TYPED_LINES_SQL}) f WHERE n_fail > 0)
"""

INGEST_OBSERVATIONS_SQL = (
    "SELECT extract_id, line_no, " + ", ".join(EXTRACT_TEXT_COLUMNS) + f" FROM ({ACCEPTED_LINES_SQL}) a"
)

LATEST_OBSERVATION_SQL = f"""
SELECT KEY, TIME_PERIOD, OBS_VALUE, OBS_STATUS, fetched_at, extract_id FROM ({ACCEPTED_LINES_SQL}) a
WHERE TIME_PERIOD IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY KEY, TIME_PERIOD
                           ORDER BY fetched_at DESC, extract_id DESC, line_no DESC) = 1
"""

REVISION_HISTORY_SQL = f"""
SELECT KEY, TIME_PERIOD, count(*) AS versions, count(DISTINCT OBS_VALUE) AS distinct_values,
       arg_min_null(OBS_VALUE, (fetched_at, extract_id, line_no)) AS first_value,
       arg_max_null(OBS_VALUE, (fetched_at, extract_id, line_no)) AS last_value,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       arg_max_null(OBS_VALUE, (fetched_at, extract_id, line_no))
         - arg_min_null(OBS_VALUE, (fetched_at, extract_id, line_no))
         AS change
FROM ({ACCEPTED_LINES_SQL}) a WHERE TIME_PERIOD IS NOT NULL GROUP BY 1, 2
"""

_OBS_COLUMNS = ", ".join(OBSERVATION_NAMES)

UPSERT_OBSERVATIONS_SQL = f"""
WITH l AS (
  SELECT {_OBS_COLUMNS} FROM ({ACCEPTED_LINES_SQL}) a WHERE TIME_PERIOD IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY KEY, TIME_PERIOD
                             ORDER BY fetched_at DESC, extract_id DESC, line_no DESC) = 1)
SELECT {_OBS_COLUMNS} FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.KEY = o.KEY AND l.TIME_PERIOD = o.TIME_PERIOD)
UNION ALL
SELECT {_OBS_COLUMNS} FROM l
"""

MART_REVISION_DIFF_SQL = f"""
WITH b AS (SELECT TIME_PERIOD, TYP_TRNSCTN, UNIT_MEASURE, sum(OBS_VALUE) AS v FROM observations
           WHERE OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE) GROUP BY 1, 2, 3),
     a AS (SELECT TIME_PERIOD, TYP_TRNSCTN, UNIT_MEASURE, sum(OBS_VALUE) AS v FROM ({UPSERT_OBSERVATIONS_SQL}) u
           WHERE OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE) GROUP BY 1, 2, 3)
SELECT coalesce(b.TIME_PERIOD, a.TIME_PERIOD) AS TIME_PERIOD, coalesce(b.TYP_TRNSCTN, a.TYP_TRNSCTN) AS TYP_TRNSCTN,
       coalesce(b.UNIT_MEASURE, a.UNIT_MEASURE) AS UNIT_MEASURE, b.v AS before_value, a.v AS after_value,
       a.v - b.v AS delta
FROM b FULL OUTER JOIN a ON b.TIME_PERIOD IS NOT DISTINCT FROM a.TIME_PERIOD
  AND b.TYP_TRNSCTN IS NOT DISTINCT FROM a.TYP_TRNSCTN AND b.UNIT_MEASURE IS NOT DISTINCT FROM a.UNIT_MEASURE
WHERE b.v IS NULL OR a.v IS NULL OR abs(a.v - b.v) > 1e-9 * greatest(abs(a.v), abs(b.v))
"""

def _failing_cells_sql() -> str:
    """One row per failing cell of the distinct lines, by the same rules as ``type_lines``."""
    from statmart.operators.typing import CHECKED_COLUMNS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_SPELLINGS)
    double_re = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|Infinity)"
    long_re = r"([+-]?[0-9]+)(\.0*)?"
    parts = []
    for c in CHECKED_COLUMNS:
        clean = f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"
        if c in DOUBLE_COLUMNS:
            cond = f"{clean} IS NOT NULL AND NOT regexp_full_match({c}, '{double_re}')"
        else:
            cond = (f"{clean} IS NULL OR NOT regexp_full_match({c}, '{long_re}') "
                    f"OR TRY_CAST(regexp_extract({c}, '{long_re}', 1) AS BIGINT) IS NULL")
        parts.append(f"SELECT extract_id, line_no, '{c}' AS column_name, {c} AS raw_value "
                     f"FROM (SELECT DISTINCT ON (extract_id, line_no) * FROM extract_lines) d WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


_FAILING_CELLS_SQL = _failing_cells_sql()

QUARANTINE_ROWS_SQL = _FAILING_CELLS_SQL

CAST_FAILURE_REPORT_SQL = f"""
SELECT extract_id, column_name, count(*) AS bad_cells, min(raw_value) AS example
FROM ({_FAILING_CELLS_SQL}) f GROUP BY 1, 2
"""

EU_TREND_VINTAGES_SQL = f"""
WITH l AS (SELECT *, CAST(date_trunc('month', fetched_at) AS DATE) AS fetched
           FROM ({ACCEPTED_LINES_SQL}) a WHERE TIME_PERIOD IS NOT NULL),
v AS (SELECT DISTINCT fetched AS vintage FROM l),
c AS (SELECT vintage, l.* FROM v JOIN l ON l.fetched <= v.vintage
      QUALIFY row_number() OVER (PARTITION BY vintage, KEY, TIME_PERIOD
                                 ORDER BY fetched_at DESC, extract_id DESC, line_no DESC) = 1)
SELECT vintage, TIME_PERIOD, TYP_TRNSCTN, UNIT_MEASURE, sum(OBS_VALUE) AS total_value
FROM c WHERE OBS_VALUE IS NOT NULL GROUP BY 1, 2, 3, 4
"""

def _loaded_export_sql() -> str:
    spellings = ", ".join(f"'{s}'" for s in NULL_SPELLINGS)
    columns = [c if c in LONG_COLUMNS else f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" if c in DOUBLE_COLUMNS
               else f"CASE WHEN {c} NOT IN ({spellings}) THEN {c} END AS {c}" for c in OBSERVATION_NAMES]
    return f"SELECT {', '.join(columns)} FROM observations"


# What loading an export of all observations gives.
LOADED_EXPORT_SQL = _loaded_export_sql()

EXTRACT_RECONCILIATION_SQL = """
WITH l AS (SELECT extract_id, count(DISTINCT line_no) AS landed_lines, count(*) AS landing_rows
           FROM extract_lines GROUP BY 1)
SELECT coalesce(m.extract_id, l.extract_id) AS extract_id, m.http_status, m.declared_rows,
       coalesce(l.landed_lines, 0) AS landed_lines, coalesce(l.landing_rows - l.landed_lines, 0) AS replayed_lines,
       CASE WHEN m.extract_id IS NULL THEN 'no_manifest'
            WHEN m.http_status <> 200 THEN 'failed'
            WHEN m.declared_rows IS NULL THEN 'undeclared'
            WHEN m.declared_rows = coalesce(l.landed_lines, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM extract_manifest m FULL OUTER JOIN l ON m.extract_id = l.extract_id
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT extract_id, min(fetched_at) AS fetched_at, count(DISTINCT line_no) AS n_lines
           FROM extract_lines GROUP BY 1),
w AS (SELECT *, max(fetched_at) OVER (ORDER BY extract_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 24 HOURS AS watermark FROM e)
SELECT extract_id, fetched_at, watermark,
       (epoch_us(watermark) - epoch_us(fetched_at)) / 3.6e9 AS delay_hours, n_lines
FROM w WHERE fetched_at < watermark
"""
