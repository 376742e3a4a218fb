"""From raw documents to token ids for training.

Each stage takes the documents that the stage before kept. All but the last
return the columns of the documents table. Nulls in any column, empty texts,
repeated rows and empty tables are handled as the operators describe.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm import byte_bpe, minhash_dedup, quality_rules, secret_scan, source_mixing
from statmart.llm.shared import new_folder, read_table, stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the length and repetition rules and their language's perplexity band."""
    return quality_rules.keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, at a similarity of 0.8 or more."""
    return minhash_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret in their texts masked; n_chars follows the text."""
    ledger = secret_scan.update_ledger(docs, new_folder(spark, "secret-ledger"))
    found = secret_scan.with_findings(docs, ledger, findings="secret_findings")
    text = secret_scan.mask_findings(F.col("text"), F.col("secret_findings"))
    changed = F.size("secret_findings") > 0
    length = F.when(changed, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumns({"text": text, "n_chars": length}).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh 1, 2, 3, repeating, in code point order."""
    return source_mixing.mix_sources(docs, weight_of_rank=F.col("rank") % 3 + 1)


def encode_and_decode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, token_ids and the text decoded from them, by the rank file in the folder TOKENIZER_DIR."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    return byte_bpe.encode_texts(docs, ranks_path, decode=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mixing", mix_sources),
    ("tokens", encode_and_decode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
