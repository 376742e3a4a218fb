"""Declared schema of the observation table and the text rules of the feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 declared observation columns, in feed order, with their declared types.
OBSERVATION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("KEY", T.StringType()),
    ("FREQ", T.StringType()),
    ("REF_AREA", T.StringType()),
    ("COUNT_AREA", T.StringType()),
    ("TYP_INFO", T.LongType()),
    ("TYP_TRNSCTN", T.StringType()),
    ("INTTN_CHNNL", T.StringType()),
    ("PYMNT_SYSTM", T.StringType()),
    ("TRANSFORMATION", T.StringType()),
    ("UNIT_MEASURE", T.StringType()),
    ("CURRENCY_TRANS", T.StringType()),
    ("TIME_PERIOD", T.StringType()),
    ("OBS_VALUE", T.DoubleType()),
    ("OBS_STATUS", T.StringType()),
    ("CONF_STATUS", T.StringType()),
    ("PRE_BREAK_VALUE", T.DoubleType()),
    ("COMMENT_OBS", T.StringType()),
    ("TIME_FORMAT", T.StringType()),
    ("BREAKS", T.DoubleType()),
    ("COMMENT_TS", T.DoubleType()),
    ("COMPILING_ORG", T.DoubleType()),
    ("DISS_ORG", T.DoubleType()),
    ("TIME_PER_COLLECT", T.StringType()),
    ("COVERAGE", T.DoubleType()),
    ("DATA_COMP", T.DoubleType()),
    ("DECIMALS", T.LongType()),
    ("METHOD_REF", T.StringType()),
    ("TITLE", T.StringType()),
    ("TITLE_COMPL", T.StringType()),
    ("UNIT", T.StringType()),
    ("UNIT_MULT", T.LongType()),
]

OBSERVATION_NAMES: list[str] = [name for name, _ in OBSERVATION_COLUMNS]
DECLARED_TYPES: dict[str, T.DataType] = dict(OBSERVATION_COLUMNS)
DOUBLE_COLUMNS: list[str] = [n for n, t in OBSERVATION_COLUMNS if isinstance(t, T.DoubleType)]
LONG_COLUMNS: list[str] = [n for n, t in OBSERVATION_COLUMNS if isinstance(t, T.LongType)]
STRING_COLUMNS: list[str] = [n for n, t in OBSERVATION_COLUMNS if isinstance(t, T.StringType)]

OBSERVATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in OBSERVATION_COLUMNS])

# A column the feed carries but the declared schema does not list; kept as text.
EXTRA_TEXT_COLUMNS: list[str] = ["COMMENT_DSET"]

# All text columns of a CSV extract line, by header name.
EXTRACT_TEXT_COLUMNS: list[str] = OBSERVATION_NAMES + EXTRA_TEXT_COLUMNS

# Whole-field, case-sensitive spellings of a missing value in the feed: the
# empty string plus the default missing-value markers of common CSV readers.
NULL_SPELLINGS: list[str] = [
    "",
    "NaN",
    "NA",
    "N/A",
    "null",
    "NULL",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "nan",
    "-nan",
    "-NaN",
    "None",
    "<NA>",
    "n/a",
    "1.#QNAN",
    "-1.#QNAN",
    "1.#IND",
    "-1.#IND",
]

# Coded dimension columns that code lists describe.
CODED_COLUMNS: list[str] = [
    "FREQ",
    "REF_AREA",
    "COUNT_AREA",
    "TYP_TRNSCTN",
    "INTTN_CHNNL",
    "PYMNT_SYSTM",
    "UNIT_MEASURE",
    "CURRENCY_TRANS",
    "OBS_STATUS",
    "CONF_STATUS",
]

# Published dashboard tables, by mart.
MART_TABLES: dict[str, str] = {
    "eu_trend": "dash_eu_trend",
    "country_map": "dash_country_map",
    "online_shift": "dash_online_shift",
    "system_dominance": "dash_system_dominance",
}

LAKE_TABLE = "lake_observations"
CODELIST_TABLE = "code_lists"
QUARANTINE_TABLE = "quarantined_lines"
REJECTION_TABLE = "rejected_extracts"
RELOADED_TABLE = "reloaded_lines"
REJECTED_DOCUMENTS_TABLE = "rejected_codelist_docs"

# Initiation channels that get their own column in the channel share pivot.
PIVOT_CHANNELS: list[str] = ["WEB", "POS", "ATM", "MOB", "PAP", "ELE", "Z"]
