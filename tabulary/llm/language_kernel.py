"""Language of a text by a string kernel.

Two texts are as similar as their sets of byte n-grams, blended over several
lengths.  A bounded sample of documents of known language trains one ridge
regression per language against all others, in the space that a few landmark
documents span (Nystrom's approximation).  A text is scored by its similarity
to the landmarks, many texts in one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm import text as T
from tabulary.llm.sampling import is_held_out, labelled_sample

LENGTHS = (1, 2, 3, 4)
#: Slots that the n-grams of one length are hashed into.
SLOTS = 2048
#: Documents of each language that the model learns from, and landmarks among them.
PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 1e-3
#: Texts scored at once.
ROWS = 1000

UNKNOWN = "und"


def ngram_sets(chunk: T.Chunk) -> np.ndarray:
    """For each document, which slots its n-grams fill: one bool row per document."""
    data = T.LOWER[chunk.data].astype(np.uint32)
    document = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))
    out = np.zeros((len(chunk), len(LENGTHS) * SLOTS), bool)
    code = np.zeros(len(data), np.uint32)
    for k, n in enumerate(LENGTHS):
        m = len(data) - n + 1
        if m <= 0:
            break
        code = code[:m] * np.uint32(0x01000193) + data[n - 1:] + np.uint32(1)
        slot = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(21)
        whole = document[:m] == document[n - 1:]
        out[document[:m][whole], k * SLOTS + slot[whole]] = True
    return out


def scaled(sets: np.ndarray) -> np.ndarray:
    """Rows whose dot products are the kernel: each length counts alike."""
    parts = sets.reshape(len(sets), len(LENGTHS), SLOTS).astype(np.float32)
    norm = np.sqrt(parts.sum(axis=2, keepdims=True) * len(LENGTHS))
    return (parts / np.maximum(norm, 1)).reshape(len(sets), -1)


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # scaled rows
    weights: np.ndarray    # landmarks x languages

    def predict(self, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language and its share of the scores, for each row of n-gram sets."""
        scores = np.exp(4 * (scaled(sets) @ self.landmarks.T @ self.weights))
        best = scores.argmax(axis=1)
        return best, scores[np.arange(len(best)), best] / scores.sum(axis=1)


def train(sets: np.ndarray, labels: list[str]) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regressions on documents of known language."""
    languages = sorted(set(labels))
    which = np.array([languages.index(x) for x in labels])
    rows = scaled(sets)
    chosen = np.concatenate([np.flatnonzero(which == i)[:LANDMARKS_PER_LANGUAGE] for i in range(len(languages))])
    landmarks = rows[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = rows @ landmarks.T @ root
    target = np.where(which[:, None] == np.arange(len(languages)), 1.0, -1.0)
    share = 1 / np.bincount(which)[which][:, None]  # every language weighs the same
    inner = mapped.T @ (mapped * share) + RIDGE * np.eye(mapped.shape[1])
    weights = root @ np.linalg.solve(inner, mapped.T @ (target * share))
    return LanguageModel(languages, landmarks, weights.astype(np.float32))


def fit(documents: DataFrame, id_col: str, text_col: str, language_col: str) -> LanguageModel | None:
    """Train on up to ``PER_LANGUAGE`` documents of each language; None if there are none."""
    @F.arrow_udf("binary")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(row).tobytes() for start in range(0, len(texts), ROWS)
                         for chunk in T.chunks(texts.slice(start, ROWS)) for row in ngram_sets(chunk)], pa.binary())

    known = documents.filter(F.col(text_col).rlike("[A-Za-z\\u00C0-\\uFFFF]"))
    rows = (labelled_sample(known.select(id_col, text_col), documents, id_col, language_col, PER_LANGUAGE)
            .select("label", sets(text_col).alias("sets")).collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r.label, r.sets))
    bits = np.frombuffer(b"".join(r.sets for r in rows), np.uint8).reshape(len(rows), -1)
    return train(np.unpackbits(bits, axis=1).astype(bool), [r.label for r in rows])


def predict_language(documents: DataFrame, model: LanguageModel | None, text_col: str = "text",
                     out_col: str = "language") -> DataFrame:
    """Add the predicted language as a column struct<lang string, score double>.

    Every row keeps its columns (one already named ``out_col`` is replaced).
    A text that is null or has no letter, and any text if there is no model,
    is ``und`` with score 0.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        language = np.full(len(texts), UNKNOWN, object)
        score = np.zeros(len(texts))
        has_letter = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        for start in range(0, len(texts) if model else 0, ROWS):
            for chunk in T.chunks(texts.slice(start, ROWS)):
                best, share = model.predict(ngram_sets(chunk))
                at = slice(start + chunk.first, start + chunk.first + len(chunk))
                language[at] = np.array(model.languages, object)[best]
                score[at] = share
        language[~has_letter], score[~has_letter] = UNKNOWN, 0
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score)], ["lang", "score"])

    return documents.withColumn(out_col, predict(F.col(text_col).cast("string")))


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter is never learned from."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(documents.filter(~is_held_out("doc_id", 4)), "doc_id", "text", "lang")
    return predict_language(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out("doc_id", 4).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))
