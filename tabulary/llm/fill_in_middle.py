"""Fill-in-the-middle training texts: the middle of a document is moved to its end.

Documents are cut between lines.  Where the lines of a batch begin is kept as a
learned index: straight pieces that predict the place of each border from its
rank, and a small correction for each, so that a cut is found without a search.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm import text as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 7
#: Documents in a hundred that are rearranged, and those among them that begin with the suffix.
REARRANGED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50

#: Farthest that a border may lie from its prediction; corrections take 16 bits.
BOUND = 32_000


@dataclass
class RankIndex:
    """Increasing numbers by rank: a line per segment and what it misses each number by."""

    first: np.ndarray   # rank at which each segment begins
    start: np.ndarray   # number there
    slope: np.ndarray
    missed: np.ndarray  # int16 per rank

    @classmethod
    def fit(cls, numbers: np.ndarray, bound: int = BOUND) -> RankIndex:
        """Make each segment as long as one line stays within ``bound`` of its numbers."""
        first, slopes = [], []
        at, span = 0, 64
        while at < len(numbers):
            end = min(at + span, len(numbers))
            step = np.arange(1, end - at)
            rise = numbers[at + 1:end] - numbers[at]
            low, high = np.maximum.accumulate((rise - bound) / step), np.minimum.accumulate((rise + bound) / step)
            k = int(np.count_nonzero(low <= high))  # the room for a slope only shrinks
            if k == len(step) and end < len(numbers):
                span *= 4
                continue
            first.append(at)
            slopes.append((low[k - 1] + high[k - 1]) / 2 if k else 0.0)
            at, span = at + k + 1, max(64, 2 * k)
        first = np.array(first, np.int64)
        index = cls(first, numbers[first], np.array(slopes), np.zeros(len(numbers), np.int16))
        index.missed = (numbers - index[np.arange(len(numbers))]).astype(np.int16)
        return index

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, "right") - 1
        predicted = self.start[segment] + np.rint(self.slope[segment] * (ranks - self.first[segment])).astype(np.int64)
        return predicted + self.missed[ranks]


def line_borders(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The borders of all lines, each text's first and last included, and the
    rank of each text's first border.  Texts cover ``data`` between ``offsets``."""
    ends = np.flatnonzero(data[offsets[0]:offsets[-1]] == 10) + offsets[0] + 1
    text = np.searchsorted(offsets, ends - 1, "right") - 1
    open_end = np.flatnonzero(np.diff(offsets) > 0)
    open_end = open_end[data[offsets[1:][open_end] - 1] != 10]
    n = len(offsets) - 1
    owner = np.concatenate([np.arange(n), text, open_end])
    borders = np.concatenate([offsets[:-1], ends, offsets[1:][open_end]])
    order = np.lexsort((borders, owner))
    return borders[order], np.searchsorted(owner[order], np.arange(n + 1))


def draws(seed: int, key: str) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the key only."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def characters(data: bytes) -> int:
    """Code points of UTF-8 data."""
    return len(data.decode())


def rearranged(keys: pa.Array, texts: pa.Array, seed: int, percent: int, suffix_first: int) -> pa.StructArray:
    """Cut each text by draws from its key and put the parts in their new order."""
    offsets, data = T.text_buffers(texts)
    borders, first = line_borders(offsets, data)
    index = RankIndex.fit(borders)
    lines = np.diff(first) - 1
    drawn = np.array([draws(seed, k) for k in keys.to_pylist()], np.int64).reshape(-1, 4)
    cuts = np.sort(drawn[:, :2] % (lines[:, None] + 1), axis=1) + first[:-1, None]
    cuts = index[cuts.ravel()].reshape(-1, 2)
    rows = []
    view = memoryview(data)
    for i, (begin, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        text = bytes(view[begin:end])
        if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or drawn[i, 2] % 100 >= percent:
            rows.append(("plain", None, None, text))
            continue
        a, b = (cuts[i] - begin).tolist()
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if drawn[i, 3] % 100 < suffix_first:
            form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
        else:
            form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
        rows.append((form, characters(prefix), characters(middle), b"".join(parts)))
    form, prefix, middle, output = zip(*rows) if rows else ((),) * 4
    return pa.StructArray.from_arrays(
        [pa.array(lines, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
         pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def original(output: bytes, form: str) -> bytes:
    """The text that was rearranged into ``output``."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    if form == "psm":
        prefix, suffix = rest.removeprefix(PREFIX).split(SUFFIX)
    else:
        suffix, prefix = rest.removeprefix(SUFFIX).split(PREFIX)
    return prefix + middle + suffix


def fill_in_middle(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", out_col: str = "fim",
                   seed: int = SEED, percent: int = REARRANGED_PERCENT,
                   suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Add the rearranged text of every document as a struct column ``out_col``.

    It has n (lines), form (psm: prefix, suffix, middle; spm: suffix first;
    plain: as it was), prefix_chars, middle_chars (null if plain) and output.
    A text that is null (then taken as empty), empty or holds one of the marks
    stays plain.  Cuts depend on ``seed`` and the id only, so equal ids are cut
    alike; a null id counts as an empty one.  A column named ``out_col`` is replaced.
    """
    @F.arrow_udf("struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>")
    def rearrange(keys: pa.Array, texts: pa.Array) -> pa.Array:
        return rearranged(keys, texts, seed, percent, suffix_first)

    return documents.withColumn(out_col, rearrange(F.coalesce(F.col(id_col).cast("string"), F.lit("")),
                                                   F.col(text_col).cast("string")))


def restored(fim_col: str = "fim") -> Column:
    """The original text of a column that ``fill_in_middle`` added."""
    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([original(o, f) for o, f in zip(outputs.cast(pa.binary()).to_pylist(), forms.to_pylist())],
                        pa.binary()).cast(pa.string())

    return restore(F.col(fim_col)["output"], F.col(fim_col)["form"])


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with digests of the new text and of the one rebuilt from it."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(documents).withColumn("text", restored()).select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(F.encode("fim.output", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("restored_sha256"))
