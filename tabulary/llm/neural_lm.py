"""Log-probability of texts under a log-bilinear neural language model.

The most frequent words, the end of a text and "any other word" are the
model's classes; their number grows with the vocabulary.  The two classes before
a word predict its class through word vectors.  The model learns from every token
of all training documents: each is told apart from all classes as noise, which
makes noise-contrastive estimation the likelihood itself.  As the classes before
a word contribute to its score one by one, the slopes of the likelihood follow
from counts of class pairs, which Spark adds up, and from products of matrices
with a row and a column for each class.  Within "any other word" a word has its
share of the corpus, so the model gives every text a probability.

Word counts cover all training documents.  Counts of frequent words travel with
the tasks; those of rarer words, which no document needs many of, are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm import text as T
from tabulary.llm.sampling import is_held_out, most_frequent
from tabulary.llm.storage import discard, materialize

OTHER, END = 0, 1
#: Words with a class of their own, for each unit of the vocabulary's cube root.
#: Normalising takes the cube of their number, so its cost follows the vocabulary.
CLASSES_PER_ROOT = 8
#: Words whose counts travel with the tasks.
FREQUENT = 100_000
SIZE = 32
#: Training ends when so many steps together raise the mean log-likelihood of a token by less than GAIN.
STEPS = 20
GAIN = 1e-3
RATE = 0.02
#: Parts in which the counts of class pairs reach the driver.
PARTS = 16


def number_of_classes(vocabulary: int) -> int:
    """Classes for a corpus with so many distinct words, OTHER and END included."""
    return 2 + round(CLASSES_PER_ROOT * vocabulary ** (1 / 3))


def class_triples(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class two before, the class before and the class of every token.

    ``bounds`` are the documents' places in ``classes``; before a document
    stand two ends.
    """
    before = np.concatenate([[END], classes[:-1]])
    before2 = np.concatenate([[END, END], classes[:-2]])[:len(classes)]
    heads = bounds[:-1]
    before[heads] = END
    before2[heads] = END
    second = heads[np.diff(bounds) > 1] + 1
    before2[second] = END
    return before2, before, classes


def with_ends(chunk: T.Chunk, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Values per word with one for the end put after each document, and their bounds."""
    return np.insert(values, chunk.word_bounds[1:], end), chunk.word_bounds + np.arange(len(chunk) + 1)


@dataclass
class LogBilinear:
    """Vectors of context and predicted classes, and how each position counts."""

    context: np.ndarray    # 2 x classes x SIZE
    predicted: np.ndarray  # classes x SIZE
    offset: np.ndarray     # classes

    def normalisers(self) -> np.ndarray:
        """log of the sum of all classes' scores, by the class two before and the class before.

        A score is a product of what either class before contributes, so the
        sums over all classes are one matrix product."""
        two, one = self.context @ self.predicted.T
        one = one + self.offset
        top_two, top_one = two.max(axis=1, keepdims=True), one.max(axis=1, keepdims=True)
        return (np.log(np.exp(two - top_two) @ np.exp(one - top_one).T) + top_two + top_one.T).astype(np.float32)

    def log10(self, triples: tuple[np.ndarray, np.ndarray, np.ndarray], normalisers: np.ndarray) -> np.ndarray:
        """log10 P(class | two classes before) for every triple."""
        two, one, word = triples
        out = np.empty(len(word))
        for i in range(0, len(word), 1 << 16):
            t, o, w = two[i:i + (1 << 16)], one[i:i + (1 << 16)], word[i:i + (1 << 16)]
            score = np.einsum("ij,ij->i", self.context[0][t] + self.context[1][o], self.predicted[w])
            out[i:i + (1 << 16)] = score + self.offset[w] - normalisers[t, o]
        return out / np.log(10)


def class_pairs(triples: tuple[np.ndarray, np.ndarray, np.ndarray], k: int) -> np.ndarray:
    """The three pairs of each class triple as places in a 3 x k x k table: first
    and last class, the last two, the first two."""
    two, one, word = (x.astype(np.int64) for x in triples)
    return np.concatenate([two * k + word, (k + one) * k + word, (2 * k + two) * k + one])


def train(codes: np.ndarray, share: np.ndarray) -> LogBilinear:
    """Model of class triples; a triple's code has the classes as its digits."""
    k = len(share)
    pairs = class_pairs((codes // k ** 2, codes // k % k, codes % k), k)
    return fit(np.bincount(pairs, minlength=3 * k * k).reshape(3, k, k), share)


def fit(pairs: np.ndarray, share: np.ndarray) -> LogBilinear:
    """Most likely model for the tokens whose ``class_pairs`` are counted in ``pairs``.

    ``share`` is each class's part of all tokens, from which training starts."""
    rng, k = np.random.default_rng(5), len(share)
    model = LogBilinear(*(x.astype(np.float32) for x in (
        rng.normal(0, 0.1, (2, k, SIZE)), rng.normal(0, 0.1, (k, SIZE)), np.log(share))))
    tokens = pairs[2].sum()
    if not tokens:
        return model
    skipped, adjacent, before = (pairs / tokens).astype(np.float32)
    parameters = (model.context, model.predicted, model.offset)
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    reached = -np.inf
    for step in count(1):
        two, one = model.context @ model.predicted.T
        one += model.offset
        top_two, top_one = two.max(axis=1, keepdims=True), one.max(axis=1, keepdims=True)
        likelihood = float((skipped * two).sum() + (adjacent * one).sum())
        two, one = np.exp(two - top_two), np.exp(one - top_one)
        sums = np.maximum(two @ one.T, np.finfo(np.float32).tiny)
        likelihood -= float((before * (np.log(sums) + top_two + top_one.T)).sum())
        if step % STEPS == 0:
            if not likelihood - reached >= GAIN:
                break
            reached = likelihood
        # how much more often each pair occurs than the model expects
        weight = before / sums
        more_two, more_one = skipped - two * (weight @ one), adjacent - one * (weight.T @ two)
        slopes = (np.stack([more_two @ model.predicted, more_one @ model.predicted]),
                  more_two.T @ model.context[0] + more_one.T @ model.context[1], more_one.sum(axis=0))
        for p, g, m, s in zip(parameters, slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p += RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return LogBilinear(*(p.astype(np.float64) for p in parameters))


@dataclass
class FrequentWords:
    """Counts of the most frequent words, by hash, and the classes of the first of them."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each word; count -1 for a word that is not frequent."""
        if not len(self.words):
            return np.full(len(words), -1), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        return np.where(found, self.counts[at], -1), np.where(found, self.classes[at], OTHER)


def _hashes(chunk: T.Chunk) -> np.ndarray:
    return chunk.words.view(np.int64)


def counted(texts: DataFrame, keys: Callable[[T.Chunk], np.ndarray], name: str) -> DataFrame:
    """Occurrences of each key of the texts: (``name``, n), counted per batch before the shuffle."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(keys(c), return_counts=True) for c in T.chunks(batch.column(0), T.LOWER)]
            if parts:
                found, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(which, np.concatenate([p[1] for p in parts]), len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=[name, "n"])

    return texts.mapInArrow(tally, f"{name} bigint, n bigint").groupBy(name).agg(F.sum("n").alias("n"))


def pair_counts(texts: DataFrame, frequent: FrequentWords, classes: int) -> np.ndarray:
    """How often each of the ``class_pairs`` occurs in all tokens of ``texts``."""
    def pairs(chunk: T.Chunk) -> np.ndarray:
        return class_pairs(class_triples(*with_ends(chunk, frequent.look_up(_hashes(chunk))[1], END)), classes)

    counts = materialize(counted(texts, pairs, "pair"), "class-pairs")
    out, files = np.zeros(3 * classes ** 2), sorted(counts.inputFiles())
    for i in range(PARTS):
        if part := files[i::PARTS]:
            rows = counts.sparkSession.read.schema(counts.schema).parquet(*part).toArrow()
            out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    discard(counts)
    return out.reshape(3, classes, classes)


def text_log_probabilities(documents: DataFrame, held_out_folds: int = 7, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under the model and under smoothed word shares.

    Documents of one fold (see ``is_held_out``) are scored but not learned
    from.  One row per row of ``documents``; a null text is empty and consists
    of its end only.  Gives ``id_col``, held_out, n_tokens, n_known (tokens met
    in training), train_tokens, base_score and score.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                             is_held_out(id_col, held_out_folds).alias("held_out"),
                             F.col(text_col).cast("string").alias("text"))
    training = texts.filter(~F.col("held_out")).select("text")
    counts = materialize(counted(training, _hashes, "word"), "word-counts")
    ends = training.count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = most_frequent(counts, FREQUENT).toArrow().sort_by([("n", "descending"), ("word", "ascending")]).to_pandas()
    classes = number_of_classes(totals["v"])
    top["class"] = np.where(np.arange(len(top)) < classes - 2, np.arange(len(top)) + 2, OTHER)
    top = top.sort_values("word")
    frequent = FrequentWords(*(top[c].to_numpy(np.int64) for c in ("word", "n", "class")))
    n, v = totals["n"] + ends, totals["v"] + (ends > 0)
    named = frequent.classes > OTHER
    of_class = np.bincount(frequent.classes[named], frequent.counts[named], classes) + 1.0
    of_class[[OTHER, END]] += totals["n"] - frequent.counts[named].sum(), ends
    model = fit(pair_counts(training, frequent, classes), of_class / of_class.sum())
    normalisers = model.normalisers()

    n_other, v_other = totals["n"] - int(frequent.counts[named].sum()), totals["v"] - int(named.sum())
    end_share = float(np.log10(ends + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in T.chunks(batch.column("text"), T.LOWER):
                part = batch.slice(chunk.first, len(chunk))
                words = _hashes(chunk)
                count, kind = frequent.look_up(words)
                rare = count < 0
                share = np.log10(np.maximum(count, 0) + 1.0)
                tokens, bounds = with_ends(chunk, kind, END)
                logs = model.log10(class_triples(tokens, bounds), normalisers)

                def total(x: np.ndarray, b: np.ndarray = chunk.word_bounds) -> np.ndarray:
                    return np.diff(np.concatenate([[0.0], np.cumsum(x)])[b])

                document = chunk.document_of_words()[rare]
                key, first, times = np.unique(T.within(words[rare].view(np.uint64), document),
                                              return_index=True, return_counts=True)
                order = np.argsort(document[first], kind="stable")
                offsets = pa.array(np.searchsorted(document[first][order], np.arange(len(chunk) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("id"), part.column("held_out"),
                    pa.array(np.diff(bounds)), pa.array(total(~rare).astype(np.int64)),
                    pa.array(total(share)), pa.array(total(np.where(kind == OTHER, share, 0))),
                    pa.array(total(kind == OTHER).astype(np.int64)), pa.array(total(logs, bounds)),
                    pa.ListArray.from_arrays(offsets, pa.array(words[rare][first][order])),
                    pa.ListArray.from_arrays(offsets, pa.array(times[order].astype(np.int32)))],
                    names=["row", "id", "held_out", "n_tokens", "known", "share", "other_share", "n_other", "logs",
                           "rare", "times"])

    kind = texts.schema["id"].dataType.simpleString()
    scored = materialize(texts.mapInArrow(
        score, f"row bigint, id {kind}, held_out boolean, n_tokens bigint, known bigint, share double, "
               "other_share double, n_other bigint, logs double, rare array<bigint>, times array<int>"), "scored-texts")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")) \
                 .select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
    met = (rare.join(counts, "word").groupBy("row")
               .agg(F.sum("times").alias("met"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_share")))
    rare_share = F.coalesce("rare_share", F.lit(0.0))
    return scored.drop("rare", "times").join(met, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("known") + F.coalesce("met", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(int(n)).cast("bigint").alias("train_tokens"),
        (F.col("share") + rare_share + F.lit(end_share) - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (F.col("logs") + F.col("other_share") + rare_share
         - F.col("n_other") * float(np.log10(n_other + v_other + 1))).alias("score"))


def language_model_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every document; a seventh is never learned from."""
    return text_log_probabilities(spark.read.parquet(f"{root}/documents.parquet"))
