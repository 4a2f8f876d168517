"""Operators that use counts over the whole corpus."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulary.llm import (balanced_mix, embedding_dedup, language_kernel, line_quality, neural_lm, quality_model,
                          sampling)
from tabulary.llm.components import connected_components
from tests.llm.rows import ODD, table, words

#: Digits are made alike when lines are compared, letters are not.
LETTERS = str.maketrans("0123456789", "abcdefghij")


def test_measures_of_repetition(spark):
    texts = ["a b c d e x a b c d e\ny\ny\n", "# one | two\n\none", "a a a a a a", *ODD]
    got = {r.doc_id: tuple(r)[1:6] for r in line_quality.quality_report(table(spark, texts)).collect()}
    assert got[0] == (13, 13, 0, 1, 10)
    assert got[1] == (5, 11, 2, 0, 0)
    assert got[2] == (6, 6, 0, 0, 6)
    assert got[3] == (0, 0, 0, 0, 0) and len(got) == len(texts)


def test_boilerplate_is_removed_but_copies_are_not(spark):
    rng = random.Random(4)
    notice = "Copyright 2020 all rights reserved by us"
    own = [f"{' '.join(words(rng, 60))}\n{notice.replace('2020', str(2000 + i))}" for i in range(40)]
    copied = "\n".join(" ".join(words(rng, 12)) for _ in range(5))
    texts = own + [f"{notice}\nsix more words are not enough"] + [copied] * 30
    documents = table(spark, texts, sources=("host",))
    kept = {r.doc_id: r.kept for r in line_quality.quality_report(documents).collect()}
    assert [i for i, k in kept.items() if not k] == [40]
    clean = {r.doc_id: r.text for r in line_quality.apply_quality_rules(documents).collect()}
    assert clean == {i: t.split("\nCopyright")[0] for i, t in enumerate(texts) if i != 40}


def test_template_pages_lose_their_lines_but_edited_copies_do_not(spark):
    rng = random.Random(8)
    menu = [" ".join(words(rng, 10)) for _ in range(4)]
    pages = ["\n".join([*menu, " ".join(f"p{i}x{k}".translate(LETTERS) for k in range(5))]) for i in range(60)]
    article = [" ".join(words(rng, 12)) for _ in range(20)]
    copies = ["\n".join(article[:i % 20] + [f"edited {i}".translate(LETTERS)] + article[i % 20 + 1:]) for i in range(60)]
    notice = "all rights reserved by the owners of this site"
    others = [" ".join(words(rng, 400)) for _ in range(2000)]
    noted = [f"{' '.join(words(rng, 50))}\n{notice}" for _ in range(15)]
    documents = table(spark, pages + copies + noted + others, sources=("host",))
    report = {r.doc_id: (r.kept, r.removed_words) for r in line_quality.quality_report(documents).collect()}
    assert [report[i] for i in range(60)] == [(False, 40)] * 60
    assert [report[i] for i in range(60, 120)] == [(True, 0)] * 60
    assert [report[i] for i in range(120, 135)] == [(True, 9)] * 15


def test_targets_are_capped_and_dealt_anew():
    assert balanced_mix.source_targets([100, 100, 100], [3, 1, 2]) == pytest.approx([200, 250 / 3, 500 / 3])
    assert balanced_mix.source_targets([0, 10], [1, 1]) == pytest.approx([0, 15])


def test_mix_meets_targets_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(balanced_mix, "BLOCK", 50)
    rng = random.Random(5)
    documents = table(spark, ODD[:8] + [" ".join(words(rng, rng.randint(1, 80))) for _ in range(900)])
    rows = balanced_mix.mix(documents, (3, 1, 2)).collect()
    again = balanced_mix.mix(documents.repartition(7), (3, 1, 2)).collect()
    assert sorted(rows) == sorted(again) and len(rows) == 908
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(abs(taken[s] - t) <= 80 for s, t in target.items())


def test_components(spark):
    rng = random.Random(6)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 340)]
    label = {x: x for link in links for x in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {x: c for x, c in label.items() if x in linked}


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 8)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    vectors = [*base, *(base[i % 5] + rng.normal(size=16) * 0.05 for i in range(60)), base[0] * 3, base[0]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)] + [(200 + i, v, 1) for i, v in enumerate(odd)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, node int"))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = {r.vec_id: r.n_links for r in got.collect()}
    want = near.sum(axis=1) - 1
    assert all(links[i] <= want[i] for i in range(len(vectors)))
    assert sum(links.values()) >= 0.97 * want.sum() and not any(links[200 + i] for i in range(len(odd)))


def test_vectors_of_every_size_are_compared(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [2.0, -1.0]), *((10 + i, [1.0, 0.0, float(i)]) for i in (0, 9, 9000)),
            (20, [3.0]), (21, [0.5]), (22, [-3.0])]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert {r.vec_id: r.component_id for r in got.collect()} == {
        1: 1, 2: 1, 3: 3, 10: 10, 19: 19, 9010: 19, 20: 20, 21: 20, 22: 22}


def test_language_model_sums_and_learns(spark):
    rng = random.Random(7)
    texts = ODD + ["the cat sat on the mat and " + " ".join(words(rng, 30, 300)) for _ in range(150)]
    rows = neural_lm.text_log_probabilities(table(spark, texts)).collect()
    held = {r.doc_id for r in table(spark, texts).filter(sampling.is_held_out("doc_id", 7)).collect()}
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i not in held for w in t)
    n, v = sum(count.values()), len(count)
    for r in rows:
        t = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(t), sum(w in count for w in t), n)
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 1) / (n + v + 1)) for w in t))
    ours = [r for r in rows if r.held_out and r.doc_id >= len(ODD)]
    assert sum(r.score for r in ours) > sum(r.base_score for r in ours)


def test_class_probabilities_are_normalised():
    k = 40
    model = neural_lm.train(np.array([5, 300, 63999]), np.full(k, 1 / k))
    two, one, word = (x.ravel() for x in np.meshgrid(*[np.arange(k)] * 3, indexing="ij"))
    chances = 10.0 ** model.log10((two, one, word), model.normalisers()).reshape(-1, k)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-4)


def test_model_learns_from_every_token(spark, monkeypatch):
    texts = ["a b c " * 100_000, "a c b", "b", "", None] + ["c a"] * 20
    given = []
    fit = neural_lm.fit
    monkeypatch.setattr(neural_lm, "fit", lambda pairs, share: given.append(pairs) or fit(pairs, share))
    rows = neural_lm.text_log_probabilities(table(spark, texts)).collect()
    training = [(texts[r.doc_id] or "").split() + [None] for r in rows if not r.held_out]
    want = [Counter(), Counter(), Counter()]
    for t in training:
        for two, one, word in zip([None, None, *t], [None, *t], t):
            for counts, pair in zip(want, ((two, word), (one, word), (two, one))):
                counts[pair] += 1
    assert len(training[0]) > 300_000
    assert [sorted(x[x > 0]) for x in given[0]] == [sorted(c.values()) for c in want]


def test_fitted_model_follows_the_pairs_it_was_given():
    rng, k = np.random.default_rng(3), 6
    chance = rng.dirichlet(np.ones(k), k)  # of a class after the one before it
    pairs = np.stack([np.outer(np.full(k, 1 / k), chance.mean(axis=0)), chance / k, np.full((k, k), 1 / k ** 2)]) * 10 ** 6
    model = neural_lm.fit(pairs, chance.mean(axis=0))
    two, one, word = (x.ravel() for x in np.meshgrid(*[np.arange(k)] * 3, indexing="ij"))
    found = 10.0 ** model.log10((two, one, word), model.normalisers()).reshape(k, k, k)
    assert np.allclose(found, chance, atol=0.05)


def test_classes_grow_with_the_vocabulary():
    sizes = [neural_lm.number_of_classes(v) for v in (0, 10**3, 10**6, 10**9)]
    assert sizes == [2, 82, 802, 8002]


def test_language_of_held_out_documents(spark, sf001):
    rows = language_kernel.document_languages_job(spark, sf001).collect()
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r.lang_pred == lang[r.doc_id] for r in rows if r.held_out and lang[r.doc_id]]
    assert sum(held) >= 0.95 * len(held)
    odd = language_kernel.predict_language(table(spark, [None, "", "12 !"]), None).collect()
    assert [tuple(r.language) for r in odd] == [("und", 0.0)] * 3


def test_texts_without_letters_have_no_language(spark):
    known = table(spark, ["one two three", "eins zwei drei"]).withColumn("lang", F.element_at(F.array(F.lit("en"), F.lit("de")), F.col("doc_id").cast("int") + 1))
    model = language_kernel.fit(known, "doc_id", "text", "lang")
    rows = language_kernel.predict_language(table(spark, ["two", "\u00b2 \u00bd \u2167", "12 !", "", None]), model).collect()
    assert [r.language.lang for r in sorted(rows, key=lambda r: r.doc_id)] == ["en", "und", "und", "und", "und"]


def test_quality_of_held_out_documents(spark, sf001):
    rows = quality_model.document_quality_job(spark, sf001).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held = [(r.predicted == labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(held) >= 0.9 * len(held) and all(0 <= r.score <= 1 for r in rows)
    assert [r.quality_score for r in quality_model.score_quality(table(spark, ODD), None).collect()] == [0.5] * len(ODD)


def test_word_vectors_come_from_all_documents(spark):
    texts = ["good words here", "bad words there", *["zebra yak"] * 9, None, ""]
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id bigint, quality int")
    model = quality_model.fit(table(spark, texts).repartition(5), labels)
    (zebra, yak), _ = quality_model.word_slots(next(quality_model.T.chunks(pa.array(["zebra yak"]))))
    places, signs = quality_model.random_vectors()
    near = np.bincount(places[:, yak], signs[:, yak], quality_model.SIZE)
    assert np.allclose(model.vectors[zebra], near / np.linalg.norm(near))


def test_empty_tables(spark):
    none = table(spark, [])
    assert line_quality.quality_report(none).collect() == []
    assert balanced_mix.mix(none, (1,)).collect() == []
    assert neural_lm.text_log_probabilities(none).collect() == []
    assert language_kernel.fit(none, "doc_id", "text", "lang") is None
    assert quality_model.fit(none, spark.createDataFrame([], "doc_id bigint, quality int")) is None
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []
