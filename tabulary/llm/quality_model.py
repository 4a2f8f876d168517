"""Quality of a text by a small neural network over word vectors.

Word vectors come from random indexing: each word has a fixed sparse random
vector, and its word vector sums those of the words around it in all documents.
A document is the mean of its word vectors.  A two-layer network is trained on a
bounded sample of labelled documents, and its output is scaled by a temperature chosen
on documents it did not train on, so that scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm import text as T
from tabulary.llm.sampling import is_held_out, labelled_sample

#: Slots that words are hashed into, and length of word vectors.
SLOTS = 1 << 16
SIZE = 48
#: Signs in a word's random vector, and words on each side that count as near.
SIGNS = 4
NEAR = 2
HIDDEN = 24
#: Labelled documents of each label that the model learns from.
PER_LABEL = 1500
#: Score from which a document is predicted to be good.
THRESHOLD = 0.7

# Letters, digits and all other than ASCII characters make words; signs in a row make one of their own.
_KIND = np.ones(256, np.uint8)
_KIND[:128] = 2
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_KIND[T.IS_SPACE] = 0


def word_slots(chunk: T.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each word or run of signs, and where each document's begin."""
    kind = _KIND[chunk.data]
    begins = kind > 0
    begins[1:] &= kind[1:] != kind[:-1]
    heads = chunk.bounds[:-1][np.diff(chunk.bounds) > 0]
    begins[heads] = kind[heads] > 0
    starts = np.flatnonzero(begins)
    values = T.byte_values(chunk.data)
    values[kind == 0] = 0
    slots = (T.segment_hash(values, starts) >> np.uint64(48)).astype(np.int64)
    return slots, np.searchsorted(starts, chunk.bounds)


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs (SIGNS x SLOTS each) of the fixed random vectors."""
    rng = np.random.default_rng(7)
    return rng.integers(0, SIZE, (SIGNS, SLOTS)), rng.choice([-1, 1], (SIGNS, SLOTS))


def add_neighbours(total: np.ndarray, slots: np.ndarray, bounds: np.ndarray, piece: int = 1 << 17) -> None:
    """Add to each word's row of ``total`` the random vectors of the words near it in its document."""
    places, signs = random_vectors()
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for k in range(1, NEAR + 1):
        for at in range(0, len(slots) - k, piece):
            one, two = slots[at:at + piece + k][:-k], slots[at + k:at + k + piece]
            same = document[at:at + piece + k][:-k] == document[at + k:at + k + piece]
            word, near = np.concatenate([one[same], two[same]]), np.concatenate([two[same], one[same]])
            for place, sign in zip(places, signs):
                np.add.at(total.reshape(-1), word * SIZE + place[near], sign[near])


def neighbour_sums(texts: DataFrame) -> np.ndarray:
    """The sums of ``add_neighbours`` over all texts, added up per slot by Spark."""
    names = [f"v{i}" for i in range(SIZE)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS, SIZE), np.int64)
        for batch in batches:
            for chunk in T.chunks(batch.column(0)):
                add_neighbours(total, *word_slots(chunk))
        met = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(total[met, i]) for i in range(SIZE))],
                                         names=["slot", *names])

    sums = (texts.mapInArrow(add, "slot bigint, " + ", ".join(f"{n} bigint" for n in names))
                 .groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)).toArrow())  # at most SLOTS rows
    total = np.zeros((SLOTS, SIZE), np.int64)
    total[sums["slot"].to_numpy()] = np.column_stack([sums[n].to_numpy() for n in names])
    return total


def word_vectors(total: np.ndarray) -> np.ndarray:
    """Word vectors of length 1 by slot; a word that is never near another stands for itself."""
    places, signs = random_vectors()
    vectors = total.astype(np.float32)
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    alone = np.flatnonzero(norm[:, 0] == 0)
    vectors /= np.maximum(norm, 1)
    for place, sign in zip(places, signs):
        vectors[alone, place[alone]] += sign[alone] / SIGNS
    return vectors


def pooled(vectors: np.ndarray, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean word vector of each document; zero for one without words."""
    out = np.zeros((len(bounds) - 1, SIZE), np.float32)
    counts = np.diff(bounds)
    some = counts > 0
    if some.any():
        out[some] = np.add.reduceat(vectors[slots], bounds[:-1][some]) / counts[some, None]
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]  # weights and offsets of both layers
    temperature: float = 1.0

    def margin(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((rows - self.mean) / self.spread @ w1 + b1) @ w2 + b2)[:, 0]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows) / self.temperature, -30, 30)))


def train(vectors: np.ndarray, rows: np.ndarray, good: np.ndarray, weight: np.ndarray, steps: int = 400) -> QualityModel:
    """Train on pooled texts marked good (1) or not (0); every fifth only sets the temperature."""
    checks = np.arange(len(rows)) % 5 == 4
    x, y, w = rows[~checks].astype(float), good[~checks, None], weight[~checks, None]
    rng = np.random.default_rng(11)
    layers = [rng.normal(0, SIZE ** -0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)]
    model = QualityModel(vectors, x.mean(axis=0), x.std(axis=0) + 1e-6, layers)
    x = (x - model.mean) / model.spread
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ layers[0] + layers[1])
        out = 1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30)))
        error = (out - y) * w / w.sum()
        back = (error @ layers[2].T) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum(axis=0)]
        for p, g, a, b in zip(layers, slopes, first, second):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            p -= 0.02 * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    margin, y, w = model.margin(rows[checks]), good[checks], weight[checks]

    def loss(temperature: float) -> float:
        return float((w * np.logaddexp(0, np.where(y == 1, -margin, margin) / temperature)).sum())

    model.temperature = min(np.geomspace(0.25, 8, 41).tolist(), key=loss) if len(y) else 1.0
    return model


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> QualityModel | None:
    """Train on up to ``PER_LABEL`` documents of each label; None without both labels.

    Word vectors are learned from all documents, labelled or not.
    The sample holds the rarer label more often than the corpus does; weights
    set that right, so that scores are probabilities for the whole corpus.
    """
    totals = {r[0]: r["count"] for r in labels.filter(F.col(label_col).isin(0, 1)).groupBy(label_col).count().collect()}
    if len(totals) < 2:
        return None
    vectors = word_vectors(neighbour_sums(documents.select(F.col(text_col).cast("string"))))
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<float>")
    def pool(texts: pa.Array) -> pa.Array:
        parts = [pooled(shared.value, *word_slots(chunk)) for chunk in T.chunks(texts)]
        return pa.array([row for part in parts for row in part], pa.list_(pa.float32()))

    sample = labelled_sample(documents.select(id_col, text_col), labels.filter(F.col(label_col).isin(0, 1)),
                             id_col, label_col, PER_LABEL)
    rows = sample.select(F.col(id_col).alias("id"), "label", pool(F.col(text_col).cast("string")).alias("row")).collect()
    rows.sort(key=lambda r: (r.id, r.row))
    good = np.array([r.label for r in rows], float)
    if len(set(good)) < 2:
        return None
    weight = np.where(good == 1, totals[1] / (good == 1).sum(), totals[0] / (good == 0).sum())
    return train(vectors, np.array([r.row for r in rows], np.float32), good, weight)


def score_quality(documents: DataFrame, model: QualityModel | None, text_col: str = "text",
                  out_col: str = "quality_score") -> DataFrame:
    """Add the probability that a text is good, as a double from 0 to 1.

    Every row keeps its columns (one already named ``out_col`` is replaced).
    Null and empty texts get the score of a text without words; without a
    model every score is 0.5.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), 0.5)
        for chunk in T.chunks(texts) if model else ():
            out[chunk.first:chunk.first + len(chunk)] = model.score(pooled(model.vectors, *word_slots(chunk)))
        return pa.array(out)

    return documents.withColumn(out_col, score(F.col(text_col).cast("string")))


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; the labels of a quarter are never learned from."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    model = fit(documents, labels.filter(~is_held_out("doc_id", 4)))
    return score_quality(documents, model).select(
        "doc_id", is_held_out("doc_id", 4).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
