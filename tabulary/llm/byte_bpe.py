"""Byte-level BPE encoding and decoding of whole documents.

A text is split by a pattern and each piece is encoded on its own.  A piece
is covered from the left by the longest matching tokens, found by an
Aho-Corasick automaton over bytes mapped to Latin-1.  Two tokens may stand
side by side only if merging by rank would leave them apart; when no token
fits, the last one is taken back and a shorter one tried.  A sequence in which
all neighbours are compatible is the one that merging by rank gives, and every
position is given up at most once, so a piece takes linear time.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path
from sys import getsizeof

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Contractions, words, numbers and other signs with the space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Bytes that a memo of a task may take before it starts afresh.
MEMO_BYTES = 64 << 20


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token ids by token bytes, from a file of ``base64 rank`` lines.

    The default is ``RANKS_FILE`` in the folder that TOKENIZER_DIR names.
    """
    lines = Path(path or Path(os.environ["TOKENIZER_DIR"]) / RANKS_FILE).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x)}


class Memo(dict):
    """A function's results by argument; emptied when they take ``MEMO_BYTES``."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function
        self.used = 0

    def __missing__(self, key):
        value = self.function(key)
        self.used += 100 + getsizeof(key) + getsizeof(value)
        if self.used > MEMO_BYTES:
            self.clear()
            self.used = 0
        self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for one vocabulary; every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.reach = max(map(len, self.ids))
        self.split = regex.compile(pattern).findall
        self.double_space = regex.compile(r"\s\s").search
        self.lone_space = regex.compile(r"(?<=\S) (?=\S)")
        self.shorter = Memo(self._shorter)
        self.halves = Memo(self._halves)
        self.left_edge = Memo(lambda t: self._edge(t, 0))
        self.right_edge = Memo(lambda t: self._edge(t, 1))
        self.compatible = Memo(self._compatible)
        self.piece = Memo(lambda x: array("i", self.encode_piece(x.encode().decode("latin-1"))).tobytes())
        self.part = Memo(lambda x: b"".join(map(self.piece.__getitem__, self.split(x))))
        self.table = pa.array([self.tokens.get(i, "").encode("latin-1") for i in range(max(self.tokens) + 1)],
                              pa.large_binary())

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        text = self.tokens[token]
        return next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        parts = list(self.tokens[token])
        while len(parts) > 2:
            ranks = [self.ids.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] >= token:
                return None  # never made by merging; only a whole piece can be this token
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.ids[parts[0]], self.ids[parts[1]]) if len(parts) == 2 else None

    def _edge(self, token: int, side: int) -> list[tuple[str, float]]:
        """What stands at a token's left (0) or right (1) end while it is merged,
        smallest first, each with the rank of the merge that ends it."""
        out, ends = [], math.inf
        while True:
            out.append((self.tokens[token], ends))
            halves = self.halves[token]
            if halves is None:
                return out[::-1]
            token, ends = halves[side], token

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging by rank leaves the two tokens side by side.

        They would merge across their border if, at some time, what stands
        on both sides of it forms a token of lower rank than the merges that
        are due there; of equal merges the leftmost comes first.
        """
        left, right = self.right_edge[pair[0]], self.left_edge[pair[1]]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            joined = self.ids.get(a + b)
            if joined is not None and joined < a_ends and joined <= b_ends:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given as bytes mapped to Latin-1."""
        if piece in self.ids:
            return [self.ids[piece]]
        compatible, longest = self.compatible, self.automaton.iter_long
        out: list[int] = []
        at = 0
        for end, token in longest(piece):
            if out and not compatible[out[-1], token]:
                break
            out.append(token)
            at = end + 1
        given_up: set[int] = set()
        while at < len(piece):
            while token is not None:
                end = at + len(self.tokens[token])
                if end not in given_up and (not out or compatible[out[-1], token]):
                    break
                token = self.shorter[token]
            if token is None:
                given_up.add(at)
                last = out.pop()
                at -= len(self.tokens[last])
                token = self.shorter[last]
            else:
                out.append(token)
                at = end
                if at < len(piece):
                    token = next(longest(piece[at:at + self.reach]))[1]  # no token is longer
        return out

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers.

        A lone space between other characters always begins a piece, so the
        text is cut there and the parts, which repeat, are remembered.
        """
        if not text:
            return b""
        parts = self.lone_space.split(text) if self.double_space(text) else text.split(" ")
        known = self.part
        return known[parts[0]] + b"".join([known[" " + x] for x in parts[1:]])

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Lists of ids; a null text has none."""
        encoded = [self.encode(x) if x else b"" for x in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in encoded])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    def decode_all(self, ids: pa.Array) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        return joined(self.table, ids)


def joined(table: pa.Array, ids: pa.Array) -> list[bytes]:
    """For each list of ids, the entries of ``table`` end to end."""
    flat = table.take(ids.flatten())
    _, ends, data = flat.buffers()
    ends = np.frombuffer(ends, np.int64)[flat.offset:flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1]
    cuts = ends[offsets - offsets[0]] if len(ids) else []
    view = memoryview(data) if data is not None else memoryview(b"")
    return [bytes(view[a:b]) for a, b in zip(cuts, cuts[1:])]


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every document: (``id_col``, ids array<int>).

    One row per row of ``documents``, repeated rows and null ids included; a
    null or empty text has no ids.  Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), codec.encode_all(part.column(1))], names=["id", "ids"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                     ids_col: str = "ids") -> DataFrame:
    """Bytes of every encoded document: (``id_col``, data binary)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe(ranks)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(codec.decode_all(batch.column(1)), pa.binary())], names=["id", "data"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, data binary").withColumnRenamed("id", id_col)


def token_digests(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """Per encoded document the number of ids and SHA-256 digests of the ids
    (decimal, joined by commas) and of the bytes they decode to."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe(ranks)
        decimal = pa.array([b"%d," % i for i in range(len(codec.table))], pa.large_binary())
        for batch in batches:
            ids = batch.column(1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), ids.value_lengths().cast(pa.int64()),
                pa.array([hashlib.sha256(x[:-1]).hexdigest() for x in joined(decimal, ids)], pa.string()),
                pa.array([hashlib.sha256(x).hexdigest() for x in codec.decode_all(ids)], pa.string()),
            ], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string") \
               .withColumnRenamed("id", id_col)


def token_digests_job(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document and report digests of its ids and of their decoding."""
    ranks = load_ranks(ranks_path)
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return token_digests(encode_documents(documents, ranks), ranks)
