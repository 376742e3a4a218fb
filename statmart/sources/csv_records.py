"""Parsing CSV files of any size, with many tasks for each file.

A line break inside a quoted field doesn't end a record, so whether a line
starts one depends on all quotes before it. Files are therefore taken in blocks
of whole lines and read twice. The first pass counts each block's quotes, and the records
that start in it if it begins outside or inside a quoted field. Sums over the
blocks of a file then tell which is the case, and number all records. The second
pass puts the lines of every block together into records. The few records that
reach over the border of a block are joined afterwards, and Spark's own CSV
parser splits all of them into fields.

Quoting follows RFC 4180: fields that hold the delimiter, a quote or a line break
are quoted and their quotes doubled. A file that ends inside a quoted field is refused.
"""

from __future__ import annotations

import csv
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.session import checkpoint_root

#: No record may have more fields; the parser sets room aside for as many.
MOST_FIELDS = 1 << 18

BLOCK = "file long, name string, block long, odd boolean, outside long, inside long, header array<string>"
RECORD = "file long, line_no long, block long, whole boolean, record string"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back."""
    folder = f"{checkpoint_root(df.sparkSession)}/{label}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)  # half the size that Spark's default gives long text rows
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def id_from_name(name: Column) -> Column:
    """The number that a path's or URL's last segment gives as ``<number>.csv``; null if it is none."""
    return F.regexp_extract(name, r"([^/?]+?)(\.csv)?/*(\?.*)?$", 1).try_cast("bigint")


def block_runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """The batch, cut where another file or block begins."""
    file, block = (batch.column(name).to_numpy() for name in ("file", "block"))
    cuts = (np.flatnonzero((file[1:] != file[:-1]) | (block[1:] != block[:-1])) + 1).tolist()
    for start, end in zip([0, *cuts], [*cuts, len(batch)] if len(batch) else []):
        yield (int(file[start]), int(block[start])), batch.slice(start, end - start)


def inside_field(odd: np.ndarray, at_start: bool) -> np.ndarray:
    """Whether each line begins inside a quoted field, and at last whether the next one would."""
    return (np.r_[0, np.cumsum(odd)] + at_start) % 2 == 1


def header_fields(record: str) -> list[str]:
    csv.field_size_limit(sys.maxsize)
    return next(csv.reader([record.removeprefix("﻿")]), [])


@dataclass
class Block:
    """What the first pass knows of a block, as if it began outside a quoted field."""

    key: tuple[int, int]
    name: str | None
    odd: bool = False
    outside: int = 0
    inside: int = 0
    header: list[str] = field(default_factory=list)
    header_open: bool = True

    def add(self, lines: pa.RecordBatch) -> None:
        inside = inside_field(lines.column("odd").to_numpy(zero_copy_only=False), self.odd)
        filled = lines.column("filled").to_numpy(zero_copy_only=False)
        self.outside += int((~inside[:-1] & filled).sum())
        self.inside += int((inside[:-1] & filled).sum())
        self.odd = bool(inside[-1])
        for text in lines.column("head") if self.key[1] == 0 and self.header_open else ():
            if text.as_py() or self.header:
                self.header.append(text.as_py())
                self.header_open = "\n".join(self.header).count('"') % 2 == 1
                if not self.header_open:
                    break

    def row(self) -> dict:
        return {"file": self.key[0], "name": self.name, "block": self.key[1], "odd": self.odd, "outside": self.outside,
                "inside": self.inside, "header": header_fields("\n".join(self.header)) if self.key[1] == 0 else None}


def scan_text(data: bytes, first: bool) -> dict:
    """What the first pass knows of a block, from all its bytes; ``first`` tells that its file begins with it."""
    view = np.frombuffer(data, np.uint8)
    quotes, ends = np.flatnonzero(view == ord('"')), np.flatnonzero(view == ord("\n"))
    ends = ends if data.endswith(b"\n") else np.r_[ends, len(data)]
    starts = np.r_[0, ends[:-1] + 1]
    inside, filled = np.searchsorted(quotes, starts) % 2 == 1, ends > starts
    header = None
    if first:
        closed = np.flatnonzero(filled.cumsum().astype(bool) & (np.searchsorted(quotes, ends) % 2 == 0))
        header = header_fields(data[:ends[closed[0]] if len(closed) else len(data)].decode().lstrip("\n"))
    return {"odd": len(quotes) % 2 == 1, "outside": int((~inside & filled).sum()), "inside": int((inside & filled).sum()),
            "header": header}


def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (file, name, block, odd, filled, head) to one row for each block."""
    schema = pa.schema([("file", pa.int64()), ("name", pa.string()), ("block", pa.int64()), ("odd", pa.bool_()),
                        ("outside", pa.int64()), ("inside", pa.int64()), ("header", pa.list_(pa.string()))])
    block = None
    for batch in batches:
        for key, lines in block_runs(batch):
            if block is None or block.key != key:
                if block:
                    yield pa.RecordBatch.from_pylist([block.row()], schema)
                block = Block(key, lines.column("name")[0].as_py())
            block.add(lines)
    if block:
        yield pa.RecordBatch.from_pylist([block.row()], schema)


def join_lines(batches: Iterator[pa.RecordBatch], separator: str) -> Iterator[pa.RecordBatch]:
    """Lines (file, block, inside, first, value) to records, whole ones and parts at the borders of blocks.

    ``inside`` and ``first`` tell how the block begins and the number of the first record that starts in it.
    """
    key, inside, number, whole, held = None, False, 0, True, []

    def out(numbers: np.ndarray, whole: bool, records: pa.Array) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, key[0])), pa.array(numbers), pa.array(np.full(n, key[1])), pa.array(np.full(n, whole)),
             records.cast(pa.string())], ["file", "line_no", "block", "whole", "record"])

    for batch in batches:
        for this, lines in block_runs(batch):
            if this != key:
                if held:
                    yield out(np.array([number]), False, pa.array([separator.join(held)]))
                key, inside, held = this, lines.column("inside")[0].as_py(), []
                number, whole = lines.column("first")[0].as_py() - 1, not inside
            values = lines.column("value")
            begins = inside_field(pc.count_substring(values, '"').to_numpy() % 2, inside)
            inside = bool(begins[-1])
            kept = begins[:-1] | (pc.binary_length(values).to_numpy() > 0)  # an empty line between records is none
            values, starts = values.filter(pa.array(kept)), np.flatnonzero(~begins[:-1][kept])
            held += values.slice(0, starts[0] if len(starts) else len(values)).to_pylist()
            if held and (len(starts) or not inside):
                yield out(np.array([number]), whole, pa.array([separator.join(held)]))
                held, whole = [], True
            if not len(starts):
                continue
            if inside:
                held, whole = values.slice(starts[-1]).to_pylist(), True
            ends = np.r_[starts, len(values)][:len(starts) + (not inside)]
            if len(ends) > 1:
                groups = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield out(number + np.arange(1, len(ends)), True, pc.binary_join(groups, separator))
            number += len(starts)
    if held:
        yield out(np.array([number]), False, pa.array([separator.join(held)]))


def parse_lines(lines: DataFrame, columns: list[str], separator: str = "\n") -> DataFrame:
    """Parse lines (name, block, value) of CSV files: ``extract_id, line_no`` and ``columns`` as text.

    The lines of one block come in order from one task, and reading them again gives the
    same blocks; a file's first block is 0. Columns are bound by each file's header.
    """
    hashed = lines.select(F.xxhash64("name").alias("file"), "name", "block", "value")
    first_block, quotes = F.col("block") == 0, F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'), F.lit("")))
    blocks = stored(hashed.select(
        "file", F.when(first_block, F.col("name")).alias("name"), "block", (quotes % 2 == 1).alias("odd"),
        (F.col("value") != "").alias("filled"), F.when(first_block, F.col("value")).alias("head"),
    ).mapInArrow(scan_blocks, BLOCK), "csv_blocks")
    return parse_blocks(hashed, blocks, columns, separator)


def parse_texts(texts: DataFrame, columns: list[str]) -> DataFrame:
    """Parse stored blocks (name, block, text) that come with what ``scan_text`` found, as ``parse_lines`` does."""
    file = F.xxhash64("name").alias("file")
    blocks = texts.select(file, F.when(F.col("block") == 0, F.col("name")).alias("name"), "block", "odd", "outside",
                          "inside", "header")
    lines = texts.select(file, "block", F.explode(F.split(F.regexp_replace("text", r"\n\z", ""), "\n", -1)).alias("value"))
    return parse_blocks(lines, blocks, columns, "\n")


def parse_blocks(lines: DataFrame, blocks: DataFrame, columns: list[str], separator: str) -> DataFrame:
    """The second pass: lines (file, block, value) to records and fields, by what is known of their ``blocks``."""
    broken = blocks.groupBy("file").agg(F.sum(F.col("odd").cast("int")).alias("odd"), F.max("name").alias("name")).where(
        "odd % 2 = 1").first()
    if broken:
        raise ValueError(f"{broken['name']} ends inside a quoted field")

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.withColumn("starts_inside", F.coalesce(F.sum(F.col("odd").cast("int")).over(before), F.lit(0)) % 2 == 1)
    started = F.when(F.col("starts_inside"), F.col("inside")).otherwise(F.col("outside"))
    begins = begins.select("file", "block", "starts_inside", (F.coalesce(F.sum(started).over(before), F.lit(0)) + 1).alias("first"))
    known = F.when(F.col("first").isNull(), F.raise_error(F.lit("a file was cut into other blocks when it was read again")))
    placed = lines.join(F.broadcast(begins), ["file", "block"], "left").select(  # one row for every block of a file
        "file", "block", known.otherwise(F.col("starts_inside")).cast("boolean").alias("inside"), "first", "value")
    records = placed.mapInArrow(lambda batches: join_lines(batches, separator), RECORD)
    whole = records.where("whole").select("file", "line_no", "record")
    if not begins.where("starts_inside").isEmpty():
        parts = F.array_sort(F.collect_list(F.struct("block", "record")))["record"]
        whole = whole.union(records.where("not whole").groupBy("file", "line_no").agg(
            F.array_join(parts, separator).alias("record")))

    width = blocks.agg(F.max(F.size("header"))).first()[0] or 1
    # For every wanted column, its place in the file's header; -1 where the file lacks it.
    places = F.transform(F.array(*[F.lit(c) for c in columns]), lambda c: F.array_position("header", c).cast("int") - 1)
    headers = blocks.where("block = 0").select("file", id_from_name(F.col("name")).alias("extract_id"), places.alias("places"))
    fields = F.from_csv("record", ", ".join(f"_c{i} string" for i in range(width)), {
        "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "maxColumns": str(MOST_FIELDS)})
    split = whole.where("line_no > 1").select("file", "line_no", fields.alias("fields")).select(
        "file", "line_no", F.array(*[f"fields._c{i}" for i in range(width)]).alias("fields"))
    # One row for every file goes to all tasks, so no record is shuffled however many files there are.
    # Empty fields become null inside the array: as 32 expressions they make a method too long to be compiled.
    bound = split.join(F.broadcast(headers), "file").select("extract_id", "line_no", F.transform(
        "places", lambda place: F.nullif(F.get("fields", place), F.lit(""))).alias("fields"))
    return bound.select("extract_id", "line_no", *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)])
