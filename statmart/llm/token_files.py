"""Token ids of a corpus in files of 64-bit words, in the order of the documents' keys.

The files are Parquet, one row per block. A block knows how many ids its part of
the files holds before it. It has the ids of some whole documents, packed by Simple-8b: four bits of each word say how many ids it
holds and how wide they are, the other 60 bits hold them. A block also has its
documents' keys and where each begins, so it is decoded at once with array
operations and any document can be cut out.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm.shared import new_folder, read_table
from statmart.llm.text_pieces import PieceEncoder, encoded
from statmart.llm.worker_cache import keep

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Encoded pieces that a worker keeps, about 200 MB; merging a new one takes far longer than finding it.
KEPT_PIECES = 1_000_000
#: Latin letters, and what follows them from an ASCII character on that is no letter.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([\x00-@\[-`{-\x7F].*)?", re.DOTALL)
#: The characters by which byte-level BPE writes bytes: visible ones stand for themselves, the others for 256 and on.
BYTE_SIGNS = np.arange(256, dtype="<u2")
BYTE_SIGNS[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)
#: Selector k packs COUNTS[k] ids of WIDTHS[k] bits; the last one is the escape for a single wide value.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_SCHEMA = "part int, before long, keys array<long>, starts array<long>, n_ids long, words binary"


def pack(values: np.ndarray) -> np.ndarray:
    """64-bit words of values below 2**60. Each word takes as many of the next values as fit."""
    n, selector = len(values), np.full(len(values), len(COUNTS) - 1, np.uint8)
    values = values.astype(np.uint64)
    narrow = values.astype(np.uint32) if n and values.max() < 2**32 else values
    for k in range(len(COUNTS) - 2, -1, -1):
        wide = np.zeros(n + COUNTS[k] + 1, np.int32)  # missing values after the last one count as zeros
        np.cumsum(narrow >= 1 << int(WIDTHS[k]) if k > 1 else narrow != 0, out=wide[1:n + 1])
        wide[n + 1:] = wide[n]
        fits = wide[COUNTS[k]:COUNTS[k] + n] == wide[:n]
        if not fits.any():
            break
        selector[fits] = k
    steps, starts, at = COUNTS[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selector = selector[starts]
    words, padded = selector.astype(np.uint64) << np.uint64(60), np.r_[values, np.zeros(240, np.uint64)]
    for k in np.unique(selector[selector > 1]):
        rows = np.flatnonzero(selector == k)
        for i in range(COUNTS[k]):
            words[rows] |= padded[starts[rows] + i] << np.uint64(i * WIDTHS[k])
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values packed in the words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    starts, out = ends - COUNTS[selector], np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for k in np.unique(selector[selector > 1]):
        rows, mask = np.flatnonzero(selector == k), np.uint64(2 ** int(WIDTHS[k]) - 1)
        for i in range(COUNTS[k]):
            out[starts[rows] + i] = words[rows] >> np.uint64(i * WIDTHS[k]) & mask
    return out[:n]


class WordEncoder(PieceEncoder):
    """Merges the letters of a piece by themselves, as byte-level BPE splits words from what follows them.

    The tokenizer's work on a text around its merges takes longer than the merges of a word.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], kept: int, merge: Callable[[str], list]):
        super().__init__(encode, kept)
        self.merge = merge

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        cut = [found.groups("") if (found := WORD.fullmatch(piece)) else ("", " " + piece) for piece in pieces]
        rests = list({rest for _, rest in cut})
        rest_ids = dict(zip(rests, self.encode(rests)))
        words = list({word for word, _ in cut}.difference(self.known))
        signs = BYTE_SIGNS[np.frombuffer("".join(f" {word}" for word in words).encode(), np.uint8)]
        space = chr(BYTE_SIGNS[ord(" ")])
        new = {word: array("i", [x.id for x in self.merge(space + text)]).tobytes()
               for word, text in zip(words, signs.tobytes().decode("utf-16-le").split(space)[1:])}
        new[""] = b""
        return [(new[word] if word in new else self.known[word]) + rest_ids[rest] for word, rest in cut]


def encoder_of(tokenizer: str) -> PieceEncoder:
    """The encoder for a tokenizer, given as JSON, which a worker keeps between tasks."""
    return keep(("tokenizer", hash(tokenizer)), lambda: new_encoder(tokenizer))


def new_encoder(tokenizer: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.int32).tobytes() for x in model.encode_batch_fast(texts, add_special_tokens=False)]

    settings = json.loads(tokenizer)
    splitter = settings["pre_tokenizer"] or {}
    if (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
            and not settings["normalizer"] and all(x["special"] for x in settings["added_tokens"])):
        return WordEncoder(encode, KEPT_PIECES, model.model.tokenize)
    return PieceEncoder(encode, KEPT_PIECES)


def block_writer(tokenizer) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(key, text) rows in order to blocks."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = encoder_of(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, ids in encoded(batch, 1, encoder):
                lengths = np.array([len(x) + 1 for x in ids])
                ends = np.cumsum(lengths)
                values = np.full(ends[-1], END_ID, np.int64)
                text_ids = np.ones(len(values), bool)
                text_ids[ends - 1] = False
                values[text_ids] = np.concatenate(ids)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "before": before, "keys": batch.column(0).slice(first, last - first).to_pylist(),
                    "starts": (ends - lengths).tolist(), "n_ids": len(values), "words": pack(values).tobytes()}],
                    schema=pa.schema([("part", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(pa.int64())),
                                      ("starts", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("words", pa.binary())]))
                before += len(values)
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, key: str = "doc_id",
                      text: str = "text") -> None:
    """Write the ids of all texts, each followed by ``END_ID``, by ascending key into ``folder``.

    A null text is an empty one. Rows with a null key come first, rows with the
    same key in the order of their texts.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(block_writer(tokenizer), BLOCK_SCHEMA).write.parquet(folder)


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks with ``start``: how many ids all blocks before hold."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))  # one row per written partition
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("before"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document in the files, from its decoded ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, starts, n, words, start = (batch.column(i)[row] for i in range(5))
                ids = unpack(np.frombuffer(words.as_py(), np.uint64), n.as_py()).astype("<u4")
                bounds = np.r_[starts.values.to_numpy(), len(ids)]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(bounds[:-1] + start.as_py()), pa.array(np.diff(bounds)),
                     pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    columns = read_blocks(spark, folder).select("keys", "starts", "n_ids", "words", "start")
    return columns.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents written as token files and read back: doc_id, start, n_tokens (with the end id), ids_crc32.

    The tokenizer defaults to the one in the folder TOKENIZER_DIR.
    """
    folder = new_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder,
                      tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_documents(spark, folder).withColumnRenamed("key", "doc_id")
