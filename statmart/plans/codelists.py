"""Code lists: parsing documents, the flat code-list table, current labels, conflicts,
codes missing from the lists, and the labelled country ranking.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.plans.marts import top_countries
from statmart.schema import CODED_COLUMNS, CODELIST_TABLE, REJECTED_DOCUMENTS_TABLE
from statmart.sinks.tables import replace_table
from statmart.sources.codelists import document_lists, flatten_entries, parse_codelist_docs, read_codelist_files
from statmart.sources.lake import read_observations, read_table

log = logging.getLogger("statmart.codelists")


def json_codelist_scan(docs: DataFrame) -> DataFrame:
    """One row per (document, listed column) of well-formed documents, with its entries."""
    return document_lists(parse_codelist_docs(docs))


def codelist_entries(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Entries of accepted documents: doc_id, column_name, entry_no, code, description."""
    return flatten_entries(parse_codelist_docs(docs), extra)


def report_rejected_documents(docs: DataFrame, table: str = REJECTED_DOCUMENTS_TABLE) -> int:
    """Write the id of every rejected document with the reason to ``table`` and log how many there are."""
    reason = F.when(F.col("well_formed"), "an entry lacks code or description").otherwise("not an object of entry lists")
    rejected = parse_codelist_docs(docs).where(~(F.col("well_formed") & F.col("complete")))
    rows = replace_table(rejected.select("doc_id", reason.alias("reason")), table)
    log.warning("%d code-list documents rejected; see table %s", rows, table)
    return rows


def load_codelists(docs: DataFrame, table: str = CODELIST_TABLE) -> int:
    """Replace the code-list table (column_name, code, description) with the entries of accepted documents."""
    report_rejected_documents(docs)
    return replace_table(codelist_entries(docs).select("column_name", "code", "description"), table)


def load_codelist_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Replace the code-list table from JSON files, one document each; return the entries with their documents."""
    docs = read_codelist_files(spark, paths)
    load_codelists(docs)
    return codelist_entries(docs)


def codelist_labels(docs: DataFrame) -> DataFrame:
    """Current description of every code: from the latest published document listing it
    with a non-null description (ties by greatest doc_id), first such entry in list order."""
    entries = codelist_entries(docs, ("published_at",)).where(F.col("description").isNotNull())
    order = F.struct(F.col("published_at"), F.col("doc_id"), -F.col("entry_no"))
    agg = entries.groupBy("column_name", "code").agg(
        F.max_by(F.struct("description", "doc_id"), order).alias("pick"))
    return agg.select("column_name", "code", F.col("pick.description").alias("description"),
                      F.col("pick.doc_id").alias("doc_id"))


def codelist_history(docs: DataFrame) -> DataFrame:
    """Every description a code has had, with the time from which and until which it applied.

    Successive documents with the same description are one version, and a description that returns is a new one. Of
    documents published at the same time the one with the greatest doc_id counts.
    """
    entries = codelist_entries(docs, ("published_at",)).where(F.col("description").isNotNull())
    described = entries.groupBy("column_name", "code", "published_at").agg(
        F.max_by("description", F.struct(F.col("doc_id"), -F.col("entry_no"))).alias("description"))
    times = Window.partitionBy("column_name", "code").orderBy("published_at")
    changes = described.withColumn("before", F.lag("description").over(times)).where(
        ~F.col("description").eqNullSafe(F.col("before")))
    return changes.select("column_name", "code", F.row_number().over(times).cast("long").alias("version_no"), "description",
                          F.col("published_at").alias("valid_from"), F.lead("published_at").over(times).alias("valid_to"))


def codelist_conflicts(docs: DataFrame) -> DataFrame:
    """Codes with more than one distinct non-null description, listed in code-point order."""
    entries = codelist_entries(docs).where(F.col("description").isNotNull())
    agg = entries.groupBy("column_name", "code").agg(F.array_sort(F.collect_set("description")).alias("descriptions"))
    return agg.select("column_name", "code", F.size("descriptions").cast("bigint").alias("n_descriptions"),
                      "descriptions").where(F.col("n_descriptions") >= 2)


def unknown_codes(obs: DataFrame, docs: DataFrame, columns: list[str] = CODED_COLUMNS) -> DataFrame:
    """Observation codes that no accepted code-list entry lists, with their row counts.

    Codes are counted per column first (map-side partial aggregation), so only
    the distinct (column, code) pairs reach the anti join with the lists.
    """
    cells = obs.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in columns
    ])).alias("cell")).select("cell.column_name", "cell.code").where(F.col("code").isNotNull())
    counts = cells.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("n_rows"))
    listed = codelist_entries(docs).select("column_name", "code").distinct()
    return counts.join(listed, ["column_name", "code"], "left_anti")


def labelled_country_totals(obs: DataFrame, docs: DataFrame, unit: str = "PN") -> DataFrame:
    """top_countries with each country's current name; same rows and order."""
    labels = codelist_labels(docs).where(F.col("column_name") == "REF_AREA").select(
        F.col("code").alias("REF_AREA"), "description")
    ranked = top_countries(obs, unit)
    return ranked.join(labels, "REF_AREA", "left").select("REF_AREA", "description", "total_value").orderBy(
        F.col("total_value").desc(), F.col("REF_AREA").asc_nulls_first())


def read_codelist_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "codelist_docs")


def run_json_codelist_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_codelist_scan(read_codelist_docs(spark, tables_dir))


def run_ingest_codelists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the code-list table; return the entries written."""
    docs = read_codelist_docs(spark, tables_dir)
    load_codelists(docs)
    return codelist_entries(docs)


def run_codelist_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codelist_history(read_codelist_docs(spark, tables_dir))


def run_codelist_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codelist_labels(read_codelist_docs(spark, tables_dir))


def run_codelist_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codelist_conflicts(read_codelist_docs(spark, tables_dir))


def run_unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_codes(read_observations(spark, tables_dir), read_codelist_docs(spark, tables_dir))


def run_labelled_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_country_totals(read_observations(spark, tables_dir), read_codelist_docs(spark, tables_dir))


# Reference SQL (DuckDB dialect) over a view named ``codelist_docs`` (and
# ``observations``). DuckDB's json functions check the same shape rules.
_ACCEPTED_ENTRIES_SQL = """
WITH docs AS (
  SELECT doc_id, published_at, body, TRY_CAST(body AS JSON) AS j FROM codelist_docs),
shaped AS (
  SELECT *, j IS NOT NULL AND json_type(j) = 'OBJECT'
         AND coalesce((SELECT bool_and(json_type(j, '$."' || replace(k, '"', '\\"') || '"') = 'ARRAY')
                       FROM unnest(json_keys(j)) t(k)), true) AS is_obj
  FROM docs),
lists AS (
  SELECT doc_id, published_at, k AS column_name, json_extract(j, '$."' || replace(k, '"', '\\"') || '"') AS items
  FROM shaped, unnest(json_keys(j)) t(k) WHERE is_obj),
entries AS (
  SELECT doc_id, published_at, column_name, CAST(i AS INTEGER) AS entry_no,
         json_extract(items, '$[' || (i - 1) || ']') AS e
  FROM lists, range(1, CAST(json_array_length(items) AS BIGINT) + 1) r(i)),
bad_docs AS (
  SELECT DISTINCT doc_id FROM entries
  WHERE json_type(e) <> 'OBJECT' OR json_extract(e, '$.code') IS NULL OR json_extract(e, '$.description') IS NULL)
SELECT doc_id, published_at, column_name, entry_no,
       CASE WHEN json_type(e, '$.code') = 'NULL' THEN NULL ELSE json_extract_string(e, '$.code') END AS code,
       CASE WHEN json_type(e, '$.description') = 'NULL' THEN NULL
            ELSE json_extract_string(e, '$.description') END AS description
FROM entries WHERE doc_id NOT IN (SELECT doc_id FROM bad_docs)
"""

INGEST_CODELISTS_SQL = f"""
SELECT doc_id, column_name, entry_no, code, description FROM ({_ACCEPTED_ENTRIES_SQL}) a
"""

CODELIST_LABELS_SQL = f"""
SELECT column_name, code, description, doc_id FROM ({_ACCEPTED_ENTRIES_SQL}) a
WHERE description IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY column_name, code ORDER BY published_at DESC, doc_id DESC, entry_no) = 1
"""

CODELIST_HISTORY_SQL = f"""
WITH d AS (SELECT column_name, code, published_at, description FROM ({_ACCEPTED_ENTRIES_SQL}) a WHERE description IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY column_name, code, published_at ORDER BY doc_id DESC, entry_no) = 1),
c AS (SELECT * FROM d QUALIFY description IS DISTINCT FROM
        lag(description) OVER (PARTITION BY column_name, code ORDER BY published_at))
SELECT column_name, code, row_number() OVER w AS version_no, description, published_at AS valid_from,
       lead(published_at) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY column_name, code ORDER BY published_at)
"""

CODELIST_CONFLICTS_SQL = f"""
SELECT column_name, code, count(DISTINCT description) AS n_descriptions,
       list_sort(list(DISTINCT description)) AS descriptions
FROM ({_ACCEPTED_ENTRIES_SQL}) a WHERE description IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT description) >= 2
"""

UNKNOWN_CODES_SQL = f"""
WITH cells AS (
  SELECT column_name, code FROM (UNPIVOT (SELECT {", ".join(CODED_COLUMNS)} FROM observations)
    ON {", ".join(CODED_COLUMNS)} INTO NAME column_name VALUE code))
SELECT column_name, code, count(*) AS n_rows FROM cells
WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({_ACCEPTED_ENTRIES_SQL}) a WHERE a.column_name = cells.column_name
                  AND a.code = cells.code)
GROUP BY 1, 2
"""

LABELLED_COUNTRY_TOTALS_SQL = f"""
WITH t AS (SELECT REF_AREA, sum(OBS_VALUE) AS total_value FROM observations
           WHERE OBS_VALUE IS NOT NULL AND NOT isnan(OBS_VALUE) AND UNIT_MEASURE = 'PN' GROUP BY 1),
l AS ({CODELIST_LABELS_SQL})
SELECT t.REF_AREA, l.description, t.total_value
FROM t LEFT JOIN l ON l.column_name = 'REF_AREA' AND l.code = t.REF_AREA
ORDER BY t.total_value DESC, t.REF_AREA ASC NULLS FIRST
"""
