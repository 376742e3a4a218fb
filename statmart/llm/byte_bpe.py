"""Byte-level BPE as a transducer: bytes in, tokens out as soon as they are certain.

The encoding of a prefix ends in exactly one token, and two tokens may follow
each other only if merging their joined bytes gives them back. A state
therefore holds, for each position where a token could still begin that
reaches beyond the bytes read, the tokens up to there. What all of them share
is certain and is put out, so the lookahead is bounded by the longest token.
States and steps are made when a text first needs them and are forgotten when
there are too many.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.shared import read_table
from statmart.llm.text_pieces import PieceEncoder, encoded
from statmart.llm.worker_cache import keep

#: How a text is split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Steps and encoded pieces that a worker keeps, together some 300 MB.
KEPT_STEPS, KEPT_PIECES = 600_000, 400_000
#: Above all ranks.
NEVER = 1 << 60
#: Tokens decoded at once.
DECODED_TOKENS = 4096


def parse_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Steps between numbered states, for tokens named by their ranks.

    A state is a token that is certain and the open positions after it, the
    earliest first: each the trie node of the bytes read since and the tokens
    up to there. Numbers are multiples of 256, so that a state plus a byte is
    the key of a step.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.nodes: dict[int, int] = {}  # node * 256 + byte: the node after it
        self.token_at, self.goes_on = [None], [True]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.goes_on[node] = True
                key = node << 8 | byte
                node = self.nodes.setdefault(key, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(None)
                    self.goes_on.append(False)
            self.token_at[node] = rank
        self.follows = lru_cache(1 << 18)(self._follows)
        self.first_pieces = lru_cache(None)(lambda token: self.edges(token, 0))
        self.last_pieces = lru_cache(None)(lambda token: self.edges(token, -1))
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: dict[int, int] = {}  # the next state, plus one if tokens are put out
        self.sure: dict[int, tuple[int, ...]] = {}
        self.start = self.number((None, 0, ()))

    def merge(self, data: bytes) -> list[bytes]:
        """Tokens of a few bytes, by joining the pair with the lowest rank until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edges(self, token: bytes, side: int) -> list[tuple[bytes, int]] | None:
        """Pieces at a token's first (0) or last (-1) place while it is merged, each with the rank that ends it.

        Nothing if merging doesn't give the token, or not in the order of ranks.
        """
        parts, out, reached = [token[i:i + 1] for i in range(len(token))], [], -1
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER or rank < reached:
                return None
            if at == (0 if side == 0 else len(parts) - 2):
                out.append((parts[side], rank))
            parts[at:at + 2], reached = [parts[at] + parts[at + 1]], rank
        return [*out, (token, NEVER)]

    def _follows(self, before: int | None, after: int) -> bool:
        """Whether merging leaves both tokens whole: no pair across the border is ever the next to be joined."""
        first_token, token = self.tokens.get(before, b""), self.tokens[after]
        left, right = self.last_pieces(first_token) if first_token else [], self.first_pieces(token)
        if left is None or right is None:
            return self.merge(first_token + token) == ([first_token, token] if first_token else [token])
        i = j = 0
        while i < len(left) and j < len(right):
            (last, last_end), (first, first_end) = left[i], right[j]
            rank = self.ranks.get(last + first, NEVER)
            if rank < last_end and rank <= first_end and rank != NEVER:  # of equal ranks the left pair is joined first
                return False
            i, j = i + (last_end <= first_end), j + (first_end <= last_end)
        return True

    def number(self, state: tuple) -> int:
        """Number of a state (certain token, node, tokens, node, tokens, ...)."""
        found = self.numbers.get(state)
        if found is None:
            found = self.numbers[state] = len(self.states) << 8
            self.states.append(state)
        return found

    def step(self, number: int, byte: int) -> int:
        state = self.states[number >> 8]
        before, last, live = state[0], None, []
        for at in range(1, len(state), 2):
            node = self.nodes.get(state[at] << 8 | byte)
            if node is None:
                continue
            chain = state[at + 1]
            if last is None:  # exactly one open position gives the last token
                token = self.token_at[node]
                if token is not None and self.follows(chain[-1] if chain else before, token):
                    last = (*chain, token)
            if self.goes_on[node]:
                live += node, chain
        live += 0, last
        chains, sure = live[1::2], 0
        low, high = min(chains), max(chains)  # what these two share, all share
        while sure < len(low) and low[sure] == high[sure]:
            sure += 1
        if sure:
            before, live[1::2] = last[sure - 1], [chain[sure:] for chain in chains]
        if len(low) > sure:  # no token can begin right after it any more
            before = None
        made = self.number((before, *live))
        if sure:
            self.sure[number | byte] = last[:sure]
            made += 1
        self.steps[number | byte] = made
        return made

    def encode(self, data: bytes) -> list[int]:
        """Ids of the bytes of one split."""
        if len(self.steps) > KEPT_STEPS:
            self.forget()
        state, out, steps = self.start, [], self.steps
        for byte in data:
            made = steps.get(state | byte)
            if made is None:
                made = self.step(state, byte)
            if made & 1:
                out += self.sure[state | byte]
                made -= 1
            state = made
        out += self.states[state >> 8][-1]
        return out


class Encoder(PieceEncoder):
    """Ids of whole texts: each split of a piece goes through the transducer."""

    def __init__(self, ranks: dict[bytes, int]):
        transducer, splits = Transducer(ranks), regex.compile(SPLIT).findall

        def encode(texts: list[str]) -> list[bytes]:
            return [np.array([i for part in splits(text) for i in transducer.encode(part.encode())],
                             np.int32).tobytes() for text in texts]
        super().__init__(encode, KEPT_PIECES)


def decode_stream(ids: Iterable[list[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of lists of ids as they arrive; characters cut between lists wait for their other bytes."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for some in ids:
        yield utf8.decode(b"".join(map(tokens.__getitem__, some)))
    yield utf8.decode(b"", final=True)


def encoder_of(lines: tuple[str, ...]) -> Encoder:
    """The encoder for a rank file, which a worker keeps between tasks."""
    return keep(("ranks", hash(lines)), lambda: Encoder(parse_ranks(lines)))


@lru_cache(2)
def tokens_of(lines: tuple[str, ...]) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(lines).items()}


def rank_lines(spark: SparkSession, ranks_path: str):
    """The lines of a rank file, broadcast: a vocabulary has a bounded size."""
    with open(ranks_path, encoding="ascii") as lines:
        return spark.sparkContext.broadcast(tuple(lines))


def encode_texts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
                 decode: bool = False) -> DataFrame:
    """(key, token_ids) of every row; a null text is an empty one, without ids.

    With ``decode``, also ``decoded``: the text decoded from the ids in the same pass.
    """
    lines = rank_lines(docs.sparkSession, ranks_path)
    rows = docs.select(key, text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = encoder_of(lines.value), tokens_of(lines.value) if decode else None
        for batch in batches:
            for first, last, ids in encoded(batch, 1, encoder):
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = {key: batch.column(0).slice(first, last - first),
                           "token_ids": pa.ListArray.from_arrays(ends, np.concatenate(ids))}
                if decode:
                    columns["decoded"] = pa.array([decode_text(x, tokens) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"`{key}` {rows.schema[0].dataType.simpleString()}, token_ids array<int>"
    return rows.mapInArrow(encode, schema + ", decoded string" * decode)


def decode_text(ids: np.ndarray, tokens: dict[int, bytes]) -> str:
    return "".join(decode_stream((ids[i:i + DECODED_TOKENS].tolist() for i in range(0, len(ids), DECODED_TOKENS)),
                                 tokens))


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text of stored ids; null ids give an empty text, bytes that are no UTF-8 the replacement character."""
    lines = rank_lines(docs.sparkSession, ranks_path)

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        tokens = tokens_of(lines.value)
        return column.map(lambda x: "" if x is None else decode_text(x, tokens))

    return docs.withColumn(out, decode(ids))


def run_byte_bpe(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every whole document encoded and decoded again.

    Returns doc_id, n_tokens, the SHA-256 of the comma-joined ids and that of the
    decoded text. The rank file defaults to the one in the folder TOKENIZER_DIR.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_texts(read_table(spark, tables_dir, "documents"), ranks_path, decode=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
