"""Judge URLs by rules on hosts and paths, looked up in a sorted digest array.

The rules' strings are hashed with 64-bit xxHash and stored in digest order in
one Arrow file. Spark ships the file to every executor, where tasks map it into
memory and share its pages. A URL is looked up by all its host's suffixes with
all path prefixes as long as some rule's path, in one vectorised binary search
for a whole batch. Hits are confirmed on the stored strings.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from statmart.llm.shared import read_table

#: (verdict, host and path); a rule holds for its host, all subdomains and all paths that start with its own.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Hosts blocked where no rule applies.
BLOCKED_HOSTS = ("spam-farm.example.org", "cheap-pills.example.org")


def digests(strings: Iterable[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(s.encode()) for s in strings], np.uint64)


def write_digests(rules: Iterable[tuple[str, str]], folder: str) -> str:
    """Write (verdict, entry) pairs in digest order to a new file in ``folder``; return its path."""
    by_entry = {entry: verdict for verdict, entry in rules}
    entries, verdicts = list(by_entry), list(by_entry.values())
    keys = digests(entries)
    order = np.argsort(keys)
    table = pa.table({"digest": keys[order], "entry": pa.array(entries, pa.string()).take(order),
                      "verdict": pa.array(verdicts, pa.string()).take(order)}).combine_chunks()
    path = os.path.join(folder, f"url-digests-{uuid.uuid4().hex}.arrow")
    with pa.OSFile(path, "wb") as sink, pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return path


class DigestTable:
    """A mapped digest file."""

    def __init__(self, path: str):
        table = pa.ipc.open_file(pa.memory_map(path)).read_all().combine_chunks()
        self.keys = table["digest"].to_numpy()
        self.entries, self.verdicts = table["entry"], table["verdict"]
        paths = {entry[entry.index("/"):] for entry in self.entries.to_pylist()}
        self.path_lengths = sorted({len(p) for p in paths})

    def find(self, wanted: list[str]) -> np.ndarray:
        """Row of each string, or -1."""
        keys = digests(wanted)
        at, end = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        found = np.full(len(wanted), -1)
        for i in np.flatnonzero(at < end):  # strings with equal digests stand side by side
            found[i] = next((row for row in range(at[i], end[i]) if self.entries[row].as_py() == wanted[i]), -1)
        return found

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str | None]]:
        """(entry, verdict) of the longest rule that fits each URL, or nulls."""
        wanted, url_of = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            labels = host.split(".")
            suffixes = [".".join(labels[k:]) for k in range(len(labels))]
            tries = {s + path[:n] for n in self.path_lengths if n <= len(path) for s in suffixes}
            wanted += tries
            url_of += [i] * len(tries)
        best: list[tuple[str | None, str | None]] = [(None, None)] * len(hosts)
        rows = self.find(wanted)
        for k in np.flatnonzero(rows >= 0):
            if len(wanted[k]) > len(best[url_of[k]][0] or ""):
                best[url_of[k]] = wanted[k], self.verdicts[rows[k]].as_py()
        return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for a null URL or one without ``://``."""
    whole, pattern = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(whole, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(whole, pattern, 2)


def judge_urls(pages: DataFrame, url: str, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``pages`` with ``host``, ``path``, and the ``rule`` and its ``verdict``, null where no rule fits."""
    spark = pages.sparkSession
    path = write_digests(list(rules), tempfile.mkdtemp(prefix="url-filter-"))
    spark.sparkContext.addFile(path)
    name, columns = os.path.basename(path), [c for c in pages.columns if c != url]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = DigestTable(SparkFiles.get(name))
        for batch in batches:
            best = table.judge(batch["host"].to_pylist(), batch["path"].to_pylist())
            rule, verdict = zip(*best) if best else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()),
                                              pa.array(verdict, pa.string())],
                                             [*batch.schema.names, "rule", "verdict"])

    host, url_path = url_parts(F.col(url))
    parts = pages.select(*columns, host.alias("host"), url_path.alias("path"))
    schema = StructType([*parts.schema.fields, StructField("rule", StringType()), StructField("verdict", StringType())])
    return parts.mapInArrow(judge, schema)


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL: page_id, host, path, rule and verdict.

    Where no rule fits, URLs of blocked hosts are blocked and all others allowed.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    hosts = [("block", f"{host}/") for host in BLOCKED_HOSTS]
    rules = [entry for _, entry in RULES]
    judged = judge_urls(pages, "url", [*hosts, *RULES])
    return judged.select("page_id", "host", "path", F.when(F.col("rule").isin(rules), F.col("rule")).alias("rule"),
                         F.coalesce("verdict", F.lit("allow")).alias("verdict"))
