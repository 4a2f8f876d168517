"""Mixing sources to target weights by balanced sampling.

Every source gets a target number of words.  A document is taken as often as
its source's ratio of target to size says: the whole part of the ratio always,
one more copy with its fraction as probability.  The cube method decides those
copies: it moves the probabilities of a few documents at a time so that the
expected numbers of words and of documents stay the same, until each is 0 or 1.
At most two documents stay undecided, and the outcome closest to the target is
taken for them.

Sources are worked on in blocks of bounded size; what a block leaves undecided
goes to the next level, where a few thousand blocks make one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm import text as T
from tabulary.llm.storage import keyed, materialize, unused

#: Documents whose copies one task decides together.
BLOCK = 4000
#: Words of the mix per word of the corpus.
TOTAL_SHARE = 1.5
#: Most copies of a document, and most words of a source per word it has.
MAX_COPIES = 2


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float = TOTAL_SHARE,
                   most: float = MAX_COPIES) -> list[float]:
    """Words to take from each source.

    ``share`` times all words are dealt out by weight; a source gets at most
    ``most`` times its size, and what it cannot take goes to the others by
    weight.
    """
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    full = size * most
    target = np.zeros(len(size))
    is_open = np.ones(len(size), bool)
    while is_open.any():
        rest = share * size.sum() - full[~is_open].sum()
        target[is_open] = rest * weight[is_open] / weight[is_open].sum()
        above = is_open & (target > full)
        if not above.any():
            break
        target[above] = full[above]
        is_open &= ~above
    return np.minimum(target, full).tolist()


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and their sum weighted by ``size`` stay.

    Three undecided documents leave one direction in which neither sum
    changes; a step along it decides at least one of them.  Up to two stay
    undecided.
    """
    p, z, rolls = chance.tolist(), size.tolist(), rng.random(len(chance)).tolist()
    active: list[int] = []
    for i, value in enumerate(p):
        if not 0 < value < 1:
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        way = (z[b] - z[c], z[c] - z[a], z[a] - z[b])
        if not any(way):
            way = (1, -1, 0)
        up = min((1 - p[k] if w > 0 else p[k]) / abs(w) for k, w in zip(active, way) if w)
        down = min((p[k] if w > 0 else 1 - p[k]) / abs(w) for k, w in zip(active, way) if w)
        step = up if rolls[i] * (up + down) < down else -down
        for k, w in zip(active, way):
            p[k] += step * w
            if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                p[k] = float(round(p[k]))
        active = [k for k in active if 0 < p[k] < 1]
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last few documents so that the words taken come closest to the expected."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    if len(left):
        options = np.array(list(product((0.0, 1.0), repeat=len(left))))
        missed = np.abs((options - chance[left]) @ size[left])
        chance = chance.copy()
        chance[left] = options[missed.argmin()]
    return chance


def mix(documents: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", share: float = TOTAL_SHARE, seed_col: str | None = None) -> DataFrame:
    """How many words the mix takes of every document.

    ``weights`` belong to the sources in code point order, null last, and are
    repeated as needed.  The list of sources and their sizes is held on the
    driver.  One row per row of ``documents``: ``id_col``, size (words; 0 for a
    null text), source_size, target, copies, taken.  Which documents are taken
    depends on ``seed_col`` (by default the id) and the sizes only, not on how
    the rows are partitioned.
    """
    count = F.arrow_udf(lambda texts: pa.array(T.word_counts(texts)), "bigint")
    rows = materialize(documents.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                        F.col(seed_col or id_col).alias("seed"),
                                        count(F.col(text_col).cast("string")).alias("size")), "document-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda s: (s.source is None, (s.source or "").encode()))
    targets = source_targets([s.source_size for s in sources], [weights[i % len(weights)] for i in range(len(sources))],
                             share)
    table = rows.sparkSession.createDataFrame(
        [(s.source, s.source_size, t, t / s.source_size if s.source_size else 0.0, s.n)
         for s, t in zip(sources, targets)],
        "source string, source_size bigint, target double, ratio double, n bigint")
    left = (rows.join(table.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
                .withColumn("key", F.xxhash64("seed", "size")).drop("seed")
                .withColumn("sure", F.floor("ratio").cast("int")).withColumn("chance", F.col("ratio") - F.col("sure")))
    schema = left.withColumn("last", F.lit(True)).drop("last").schema

    most = max((s.n for s in sources), default=0)
    decided = None
    while True:
        blocks, last = F.ceil(F.col("n") / BLOCK), most <= BLOCK

        def decide(block: pd.DataFrame, last: bool = last) -> pd.DataFrame:
            # small documents last, so that those left undecided matter least
            block = block.sort_values(["size", "key"], ascending=False, ignore_index=True)
            rng = np.random.default_rng(abs(int(block["key"].iloc[0])))
            chance = flight(block["chance"].to_numpy(), block["size"].to_numpy(float), rng)
            return block.assign(chance=land(chance, block["size"].to_numpy(float)) if last else chance)

        done = materialize(left.groupBy("source", F.pmod(F.hash("key", F.lit(most)), blocks).alias("block"))
                               .applyInPandas(lambda _, block: decide(block), schema), "mix")
        if last:
            decided = done if decided is None else decided.unionByName(done)
            break
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled = done.filter(~is_open)
        decided = settled if decided is None else decided.unionByName(settled)
        # each block leaves two documents at most
        left = done.filter(is_open).withColumn("n", (2 * F.ceil(F.col("n") / BLOCK)).cast("bigint"))
        most = 2 * ceil(most / BLOCK)
    copies = F.col("sure") + F.col("chance").cast("int")
    return decided.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
                          (F.col("size") * copies).alias("taken"))


def mixed(documents: DataFrame, weights: Sequence[float], text_col: str = "text", source_col: str = "source",
          share: float = TOTAL_SHARE) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as it is taken."""
    rows, key = keyed(documents, text_col)
    seed, copies, copy = (unused(rows, name) for name in ("seed", "copies", "copy"))
    taken = mix(rows.withColumn(seed, F.xxhash64(text_col)), weights, key, text_col, source_col, share, seed)
    taken = taken.filter("copies > 0").select(key, F.col("copies").alias(copies))
    return (rows.join(taken, key).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
                .select(documents.columns))


def mix_sources_job(spark: SparkSession, root: str, weights: Sequence[float] = (3, 1, 2)) -> DataFrame:
    """Words taken of every document when its source is mixed in by weight."""
    return mix(spark.read.parquet(f"{root}/documents.parquet"), weights).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
