"""Code-list JSON documents: one JSON object per document mapping a column name to a
list of ``{"code", "description"}`` entries.

Documents are parsed on the executors with ``from_json`` into
``map<string, array<map<string, string>>>``. Entries are maps rather than
structs so that a missing key (``map_contains_key`` false) can be told apart
from a JSON null (key present, value null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "map<string, array<map<string, string>>>"
ENTRY_KEYS = ("code", "description")


def parsed_document(body: str | Column = "body") -> Column:
    """The document as a map of lists of entry maps; null when it is not one valid JSON document of that shape.

    Of a repeated top-level name the last list counts.
    """
    b = F.col(body) if isinstance(body, str) else body
    # Inside brackets, anything after the object makes the array invalid or longer than one.
    one = F.from_json(F.concat(F.lit("["), b, F.lit("]")), f"array<{DOCUMENT_SCHEMA}>", {"allowSingleQuotes": "false"})
    document = F.when(F.size(one) == 1, one[0])
    names = F.array_distinct(F.map_keys(document))
    lists = F.transform(names, lambda name: F.element_at(
        F.filter(F.map_entries(document), lambda entry: entry["key"] == name), -1)["value"])
    return F.map_from_arrays(names, lists)


def well_formed(parsed: Column, body: Column) -> Column:
    """True when the body is one JSON object whose values are all lists of objects.

    The parser stops after the first complete value, so the body must also end
    with the object's closing brace.
    """
    lists_of_objects = F.forall(
        F.map_values(parsed), lambda v: v.isNotNull() & F.forall(v, lambda e: e.isNotNull()))
    return F.coalesce(parsed.isNotNull() & lists_of_objects & body.rlike(r"\}\s*\z"), F.lit(False))


def entries_complete(parsed: Column) -> Column:
    """True when every entry of a well-formed document has both a code and a description key."""
    return F.forall(
        F.map_values(parsed),
        lambda v: F.forall(v, lambda e: F.map_contains_key(e, "code") & F.map_contains_key(e, "description")),
    )


def parse_codelist_docs(docs: DataFrame) -> DataFrame:
    """Code-list documents with ``parsed`` (map or null), ``well_formed`` and ``complete`` flags."""
    parsed = parsed_document("body")
    with_parsed = docs.withColumn("parsed", parsed)
    return with_parsed.withColumn("well_formed", well_formed(F.col("parsed"), F.col("body"))).withColumn(
        "complete", F.col("well_formed") & entries_complete(F.col("parsed")))


def entry_value(entry: Column, key: str) -> Column:
    """The value of ``key`` in an entry; null without it; of a repeated key the last value counts."""
    return F.try_element_at(F.filter(F.map_entries(entry), lambda pair: pair["key"] == key), F.lit(-1))["value"]


def document_lists(parsed_docs: DataFrame) -> DataFrame:
    """One row per (document, listed column) of well-formed documents, entries as (code, description)."""
    ok = parsed_docs.where("well_formed")
    lists = ok.select("doc_id", F.explode("parsed").alias("column_name", "items"))
    entries = F.transform("items", lambda e: F.struct(*[entry_value(e, key).alias(key) for key in ENTRY_KEYS]))
    return lists.select("doc_id", "column_name", entries.alias("entries"))


def flatten_entries(parsed_docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry of accepted (well-formed and complete) documents.

    Columns: doc_id, column_name, entry_no (1-based list position), code,
    description and any ``extra`` document columns.
    """
    ok = parsed_docs.where(F.col("well_formed") & F.col("complete"))
    lists = ok.select("doc_id", *extra, F.explode("parsed").alias("column_name", "items"))
    entries = lists.select("doc_id", *extra, "column_name", F.posexplode("items").alias("pos", "entry"))
    return entries.select(
        "doc_id", *extra, "column_name",
        (F.col("pos") + 1).cast("int").alias("entry_no"),
        *[entry_value(F.col("entry"), key).alias(key) for key in ENTRY_KEYS],
    )


def read_codelist_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read JSON code-list files, one document per file, into the document table shape.

    ``doc_id`` is the number that names the file, ``<doc_id>.json``, or a hash
    of the path of a file named otherwise; ``published_at`` is the file's
    modification time and ``body`` its whole text.
    """
    path = F.col("_metadata.file_path")
    number = F.regexp_extract(path, r"/(\d+)\.json$", 1).try_cast("bigint")
    raw = spark.read.text(paths, wholetext=True)
    return raw.select(
        F.coalesce(number, F.xxhash64(path)).alias("doc_id"),
        F.lit(None).cast("bigint").alias("source_id"),
        F.col("_metadata.file_modification_time").alias("published_at"),
        F.col("value").alias("body"),
    )
