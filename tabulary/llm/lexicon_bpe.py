"""BPE encoding and decoding with a lexicon of frequent words.

Most of a corpus is made of a few words.  The most frequent ones of all texts
are encoded once and compiled, with their token ids, into a small automaton
that every executor gets as a file and maps into memory.  Other words are
merged by rank, one by one.

A word here is what stands between two single spaces, with the space before it:
no token reaches across that border.  Texts with other white space after a
space, or with special tokens, are split piece by piece instead.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulary.llm.byte_bpe import joined
from tabulary.llm.lexicon import LONGEST, Lexicon, write_lexicon
from tabulary.llm.sampling import most_frequent
from tabulary.llm.storage import discard, materialize

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Words that the lexicon holds; others are merged when met.
LEXICON_WORDS = 100_000
#: Text encoded at once, and the length at which a text is cut where words meet.
SLICE_BYTES = 2 << 20
SECTION = 1 << 20
#: Documents decoded at once.
ROWS = 500

_SPACES_MEET = r" [\s\pZ\x{85}\x0b\x1c-\x1f]| $"
_BORDER = re.compile(r" (?=\S)")

#: The characters that stand for bytes in the vocabulary: visible Latin-1
#: characters for themselves, those from 256 on for the other bytes in turn.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in _VISIBLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class Merges:
    """Merges of neighbouring tokens by rank."""

    NONE = 1 << 30
    #: Pieces with more bytes are merged one by one, in time n log n.
    LONG = 256

    def __init__(self, pairs: np.ndarray, made: np.ndarray):
        """``pairs`` by rank, and the id that each becomes."""
        self.size = int(max(pairs.max(initial=0), made.max(initial=0))) + 1
        code = pairs[:, 0] * self.size + pairs[:, 1]
        self.rank = np.argsort(code)
        self.code, self.made = code[self.rank], made

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; NONE if the two stay apart."""
        code = left * self.size + right
        at = np.minimum(np.searchsorted(self.code, code), len(self.code) - 1)
        return np.where(self.code[at] == code, self.rank[at], self.NONE)

    def apply(self, ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge within pieces of ``size`` tokens that stand end to end.

        Gives the ids left and the piece of each.  In every round each piece
        merges its pair of lowest rank, of equal ones the leftmost.
        """
        piece = np.repeat(np.arange(len(size)), size)
        done = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        if (size > self.LONG).any():
            for i in np.flatnonzero(size > self.LONG):
                own = self.merged(ids[np.searchsorted(piece, i):np.searchsorted(piece, i, "right")])
                done.append((np.full(len(own), i), np.array(own)))
            short = size[piece] <= self.LONG
            piece, ids = piece[short], ids[short]
        rank = np.full(len(ids), self.NONE)
        rank[:-1] = np.where(piece[1:] == piece[:-1], self.ranks(ids[:-1], ids[1:]), self.NONE)
        while len(ids):
            starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            merging = best < self.NONE << 32
            stays = np.repeat(merging, np.diff(np.append(starts, len(ids))))
            done.append((piece[~stays], ids[~stays]))
            at = best[merging] & 0xFFFFFFFF
            ids[at] = self.made[best[merging] >> 32]
            stays[at + 1] = False
            at = np.cumsum(stays)[at] - 1
            ids, piece, rank = ids[stays], piece[stays], rank[stays]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                rank[left] = np.where((piece[left] == piece[right]) & (left < right), self.ranks(ids[left], ids[right]), self.NONE)
        piece, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(piece, kind="stable")
        return ids[order], piece[order]

    def merged(self, ids: np.ndarray) -> list[int]:
        """Ids of one long piece; merges that are due wait in a heap."""
        def due(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int, int]]:
            rank = self.ranks(left, right)
            some = rank < self.NONE
            return list(zip(*(x[some].tolist() for x in (rank, at, left, right))))

        n, before, after = len(ids), list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        heap = due(ids[:-1], ids[1:], np.arange(n - 1))
        heapify(heap)
        made, known = self.made.tolist(), dict(zip(self.code.tolist(), self.rank.tolist()))
        ids = ids.tolist()
        while heap:
            rank, i, left, right = heappop(heap)
            j = after[i]
            if j == n or ids[i] != left or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j] = made[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (rank := known.get(ids[a] * self.size + ids[b])) is not None:
                    heappush(heap, (rank, a, ids[a], ids[b]))
        return [x for x in ids if x >= 0]


@dataclass
class Vocabulary:
    """What a tokenizer file says: ids, merges in order, special tokens, and how text is split."""

    ids: dict[str, int]
    merges: Merges
    special: dict[str, int]
    splitter: object

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a byte-level BPE tokenizer; the default is ``TOKENIZER_FILE`` in
        the folder that TOKENIZER_DIR names."""
        path = path or str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
        parts = json.loads(Path(path).read_text(encoding="utf-8"))
        ids = parts["model"]["vocab"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in parts["model"]["merges"]]
        merges = Merges(np.array([(ids[a], ids[b]) for a, b in pairs], np.int64).reshape(-1, 2),
                        np.array([ids[a + b] for a, b in pairs], np.int64))
        return cls(ids, merges, {t["content"]: t["id"] for t in parts["added_tokens"]},
                   Tokenizer.from_file(path).pre_tokenizer)

    def token_bytes(self) -> pa.Array:
        """The bytes of each token, by id."""
        out = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in self.ids.items():
            out[i] = bytes(BYTE_OF[c] for c in token)
        for token, i in self.special.items():
            out[i] = token.encode()
        return pa.array(out, pa.large_binary())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text without special tokens, and for each the place in the
        text where its piece begins."""
        pieces = self.splitter.pre_tokenize_str(text)
        letter = np.zeros(512, np.int64)
        letter[[ord(c) for c in BYTE_OF]] = [self.ids[c] for c in BYTE_OF]
        letters = np.frombuffer("".join([p for p, _ in pieces]).encode("utf-16-le"), np.uint16)
        ids, piece = self.merges.apply(letter[letters], np.array([len(p) for p, _ in pieces], np.int64))
        return ids, np.array([begin for _, (begin, _) in pieces], np.int64)[piece]

    def encode_words(self, words: list[str]) -> pa.Array:
        """Lists of ids of words, all merged together.

        Words begin with a space and a visible character, which is where a piece
        begins in any text, or are set apart by a line break.
        """
        alone = [w[:1].isspace() and not (w[0] == " " and not w[1:2].isspace() and len(w) > 1) for w in words]
        parts = ["" if a or not w else w if w[0] == " " else "\n" + w for w, a in zip(words, alone)]
        begin = np.cumsum([0] + [len(p) for p in parts])
        ids, place = self.encode("".join(parts))
        word = np.searchsorted(begin, place, "right") - 1
        broken = np.array([p[:1] == "\n" for p in parts] + [False])
        own = ~(broken[word] & (place == begin[word]))
        ids, word = ids[own], word[own]
        for i in np.flatnonzero(alone):
            more = self.encode(words[i])[0]
            ids, word = np.append(ids, more), np.append(word, np.full(len(more), i))
        ids = ids[np.argsort(word, kind="stable")].astype(np.int32)
        return as_lists(ids, np.bincount(word, minlength=len(words)))


def as_lists(ids: np.ndarray, size: np.ndarray) -> pa.Array:
    """Lists of the given sizes that follow each other in ``ids``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)),
                                    pa.array(ids.astype(np.int32)))


def sections(text: str) -> Iterator[str]:
    """A long text cut before words, so that the parts can be encoded alone."""
    begin = 0
    while len(text) - begin > SECTION:
        border = _BORDER.search(text, begin + SECTION)
        if not border:
            break
        yield text[begin:border.start()]
        begin = border.start()
    yield text[begin:]


class LexiconBpe:
    """Encoder that looks words up in a lexicon and merges those it lacks."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.by_piece = "|".join([_SPACES_MEET, *(re.sub(r"(\W)", r"\\\1", s) for s in special)])

    def encode_text(self, text: str) -> np.ndarray:
        """Ids of any text, piece by piece."""
        out = [np.zeros(0, np.int64)]
        for section in sections(text):
            for part in self.special.split(section) if self.special else [section]:
                known = self.vocabulary.special.get(part)
                out.append(self.vocabulary.encode(part)[0] if known is None else np.array([known]))
        return np.concatenate(out)

    def ids_of_words(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Lists of ids, and which of them belongs to each word."""
        place = self.lexicon.places(words)
        lacking = np.flatnonzero(place < 0)
        merged = self.vocabulary.encode_words(words.take(pa.array(lacking)).to_pylist())
        place[lacking] = len(self.lexicon) + np.arange(len(lacking))
        return pa.concat_arrays([self.lexicon.ids, merged]), place

    def encode_plain(self, texts: pa.Array) -> pa.Array:
        """Lists of ids of texts that single spaces split into words."""
        parts = pc.split_pattern(texts, " ")
        bounds = np.concatenate([[0], np.cumsum(parts.value_lengths().to_numpy())])
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary
        code = coded.indices.to_numpy().astype(np.int64)
        code[bounds[:-1]] += len(words)  # the first word of a text has no space before it
        used, code = np.unique(code, return_inverse=True)
        words = pa.concat_arrays([pc.binary_join_element_wise(pa.scalar(" ", words.type), words, pa.scalar("", words.type)),
                                  words]).take(pa.array(used))
        ids, which = self.ids_of_words(words)
        per_word = ids.take(pa.array(which[code]))
        ends = np.concatenate([[0], np.cumsum(per_word.value_lengths().to_numpy())])
        return pa.ListArray.from_arrays(pa.array(ends[bounds].astype(np.int32)), per_word.flatten())

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Lists of ids; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return as_lists(np.zeros(0), np.zeros(0))
        by_piece = pc.match_substring_regex(texts, self.by_piece)
        rest = by_piece.to_numpy(zero_copy_only=False)
        plain = texts.filter(pc.invert(by_piece))
        lists = [self.encode_plain(plain)] if len(plain) else []
        if rest.any():
            found = [self.encode_text(t) for t in texts.filter(by_piece).to_pylist()]
            lists.append(as_lists(np.concatenate(found), np.array([len(x) for x in found])))
        order = np.argsort(np.argsort(rest, kind="stable"))
        return pa.concat_arrays(lists).take(pa.array(order))


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``size`` bytes of text, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy())
    begin = 0
    while begin < batch.num_rows:
        held = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, held + size, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def frequent_words(texts: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The words that occur most often in all texts (a single string column), the space before them left out.

    Words met once only in a part of a batch are not counted there; no
    frequent word is missed for that.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                found = pc.split_pattern(part.column(0).drop_null(), " ").flatten().value_counts()
                size = pc.binary_length(found.field("values"))
                often = pc.and_(pc.greater(found.field("counts"), 1), pc.and_(pc.greater(size, 0), pc.less(size, LONGEST)))
                found = found.filter(often)
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    counts = materialize(texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")),
                         "frequent-words")
    words = [row.word for row in most_frequent(counts, most).select("word").collect()]
    discard(counts)
    return words


#: Folders of files that executors may still fetch; removed when the process ends.
_sent: list[tempfile.TemporaryDirectory] = []


def send_lexicon(spark: SparkSession, vocabulary: Vocabulary, words: list[str]) -> str:
    """Compile words into a lexicon, send it to all executors and return the file's name."""
    spaced = sorted({" " + w for w in words}, key=str.encode)
    folder = tempfile.TemporaryDirectory(prefix="tabulary-lexicon-")
    _sent.append(folder)
    name = f"lexicon-{uuid.uuid4().hex}.arrow"
    path = str(Path(folder.name).resolve() / name)
    write_lexicon(path, [w.encode() for w in spaced], vocabulary.encode_words(spaced))
    spark.sparkContext.addFile(path)
    return name


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
                     lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Token ids of every document: (``id_col``, ids array<int>).

    Special tokens written in a text become their ids.  One row per row of
    ``documents``, repeated rows and null ids included; a null or empty text has
    no ids.  Other columns are ignored.  The size of the lexicon changes the
    speed only.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    name = send_lexicon(documents.sparkSession, vocabulary, frequent_words(rows.select("text"), lexicon_words))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = LexiconBpe(vocabulary, Lexicon(SparkFiles.get(name)))
        for batch in batches:
            for part in slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), codec.encode_all(part.column(1))], names=["id", "ids"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", out_col: str = "text") -> DataFrame:
    """``encoded`` with the text that its ids stand for; bytes that are no UTF-8 become U+FFFD."""
    table = vocabulary.token_bytes()

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([x.decode("utf-8", "replace") for start in range(0, len(ids), ROWS)
                         for x in joined(table, ids.slice(start, ROWS))], pa.string())

    return encoded.withColumn(out_col, decode(ids_col))


def token_digests_job(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document and report digests of its ids and of their decoding."""
    vocabulary = Vocabulary.load(tokenizer_path)
    encoded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
    decimal = pa.array([b"%d," % i for i in range(len(vocabulary.token_bytes()))], pa.large_binary())

    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(x[:-1]).hexdigest() for start in range(0, len(ids), ROWS)
                         for x in joined(decimal, ids.slice(start, ROWS))], pa.string())

    return decode_documents(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), digest("ids").alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
