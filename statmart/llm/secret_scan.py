r"""Find secrets with a ledger of the texts scanned so far.

Every text version is addressed by its SHA-256. A ledger holds one row per
scanned pair of a text and a version of the rules, with the findings. A run
scans only pairs that the ledger lacks, each text once however many documents
hold it, appends them, and joins the findings back to all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.shared import BROADCAST_ROWS, free_name, new_folder, read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: What can stand between the lines of a key: white space, also escaped, quotes, and marks of comments or quotations.
_GAP = r"""(?:[\s"'>#*|,+]|\\[nrt])*+"""
#: A key from its BEGIN line through its END line. Without one it ends with its base64 lines, of which the last can be short.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-{5,}+END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{_GAP}[A-Z][A-Za-z]*+-[A-Z][A-Za-z]*+:\x20*+[^\s\\]++)*+"
    rf"(?:(?:{_GAP}[A-Za-z0-9+/=\\]{{16,}}+)++"
    rf"""(?:{_GAP}[A-Za-z0-9+/]++(?:=++|(?![\x20\t]*+[^\x20\t\r\n"'\\])))?+)?+)""")

#: Character runs may state their least length in the pattern: a shorter run holds no longer one.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", PRIVATE_KEY),
)
#: Kinds that the digest of base findings covers.
BASE_KINDS = ("assign", "access", "hex")


def rules_version(rules: tuple[Rule, ...]) -> Column:
    """Digest that changes with any rule."""
    return F.sha2(F.lit(repr(rules)), 256)


def spans(text: Column, rule: Rule, kind: int) -> Column:
    """(start, kind, end) of the rule's leftmost matches without overlap, in code points.

    The text between the matches gives their places: each match starts after
    all pieces and matches before it.
    """
    pattern = F.lit(rule.pattern)
    lengths = F.zip_with(
        F.transform(F.split(text, rule.pattern, -1), lambda piece: F.length(piece).cast("long")),
        F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                     F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part")),
        lambda piece, match: F.struct(piece.alias("piece"), F.length(match["whole"]).cast("long").alias("whole"),
                                      F.length(match["part"]).alias("part")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("starts"))
    starts = F.aggregate(lengths, start, lambda done, x: F.struct(
        (done["at"] + x["piece"] + F.coalesce(x["whole"], F.lit(0))).alias("at"),
        F.concat(done["starts"], F.array(done["at"] + x["piece"])).alias("starts")))["starts"]
    found = F.zip_with(starts, lengths, lambda at, x: F.struct(
        at.alias("start"), F.lit(kind).alias("kind"), (at + x["whole"]).alias("end"), x["part"].alias("part")))
    kept = F.filter(found, lambda x: x["end"].isNotNull() & (x["part"] >= rule.least))
    return F.when(text.rlike(rule.pattern), F.transform(kept, lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))))


def all_spans(text: Column, rules: tuple[Rule, ...]) -> Column:
    """Spans of all rules by start, then rule."""
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return F.array_sort(F.concat(*[F.coalesce(spans(text, rule, i), none) for i, rule in enumerate(rules)]))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's rows; none while nothing was written there."""
    schema = "blob binary, rules string, findings array<struct<start:bigint,kind:int,end:bigint>>"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def content_address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def update_ledger(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts of ``docs`` that ``ledger`` lacks under these rules; return the ledger's rows for the rules.

    One document stands for all that hold the same text. Only its row is
    scanned, so copies of a text cost no scan and land in different tasks.
    """
    spark = docs.sparkSession
    version = rules_version(rules)
    known = read_ledger(spark, ledger).where(F.col("rules") == version).select("blob")
    texts = docs.select(content_address(F.col(text)).alias("blob"), F.xxhash64(F.col(key)).alias("holder"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    unseen = texts.groupBy("blob").agg(F.min("holder").alias("holder")).join(known, "blob", "left_anti")
    scanned = (texts.join(unseen.hint("shuffle_hash"), ["blob", "holder"], "left_semi")
               .select("blob", version.alias("rules"), all_spans(F.col("text"), rules).alias("findings")))
    scanned.write.mode("append").parquet(ledger)
    return read_ledger(spark, ledger).where(F.col("rules") == version)


def with_findings(docs: DataFrame, ledger_rows: DataFrame, text: str = "text",
                  findings: str = "findings") -> DataFrame:
    """``docs`` with the findings of their texts: an empty array where there are none.

    Only texts with a finding take part in the join; they are broadcast when
    they are few.
    """
    blob, address = free_name(docs.columns, "found_blob"), content_address(F.col(text))
    # A text held by rows with equal keys can have been scanned more than once, with equal findings.
    found = (ledger_rows.where(F.size("findings") > 0).groupBy("blob").agg(F.max("findings").alias(findings))
             .withColumnRenamed("blob", blob))
    if ledger_rows.where(F.size("findings") > 0).limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        found = F.broadcast(found)
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (docs.join(found, address == F.col(blob), "left")
            .select(*docs.columns, F.coalesce(F.col(findings), none).alias(findings)))


def mask_findings(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """The text with every finding replaced by ``mask``; overlapping findings share one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, x: Column) -> Column:
        piece = F.substring(text, (done["at"] + 1).cast("int"), (x["start"] - done["at"]).cast("int"))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= done["at"], F.concat(done["out"], piece, F.lit(mask)))
                        .otherwise(done["out"]).alias("out"))

    rest = F.aggregate(findings, start, step)
    masked = F.concat(rest["out"], F.substring(text, (rest["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(findings) > 0, masked).otherwise(text)


def span_list(findings: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``kind:start:end`` of the findings, comma-joined."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"],
                                                                    x["end"])), ",")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every whole text of the documents, scanned through a new ledger.

    Returns doc_id, the number of findings of each base kind, the SHA-256 of the
    base kinds' spans and all spans. A null text has no secrets.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_findings(docs, update_ledger(docs, new_folder(spark, "secret-ledger"))).select("doc_id", "findings")
    base = F.filter("findings", lambda x: x["kind"] < len(BASE_KINDS))

    def count(number: int) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == number)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("findings")).alias("spans"))
