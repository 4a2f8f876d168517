"""The pipeline's stages, and the operators that return whole documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tabulary.llm import balanced_mix, line_quality, ngram_join
from tabulary.llm.storage import divided
from tests.llm.rows import ODD, table, words


def test_stages_pass_documents_on(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf001), "test")
        assert docs.columns == columns, name
        assert docs.count() > 0.6 * before, name
    tokens = corpus_pipeline.encode(spark, docs, sf001)
    assert tokens.count() == docs.count()


def test_operators_accept_any_extra_column(spark):
    rng = random.Random(2)
    texts = [" ".join(words(rng, 40)) for _ in range(30)]
    notice = "all rights reserved by the owners of this site"
    texts = [*ODD, *texts, *texts[:5], *(f"{t}\n{notice}" for t in texts[:20])]
    names = "row_key bits bits_at removed_lines removed kept seed copies copy _row place half".split()
    documents = table(spark, texts, sources=("host",)).withColumns({n: F.lit(n) for n in names})
    expected = {r.doc_id: r.text for r in table(spark, texts).collect()}
    for result, smallest in ((line_quality.apply_quality_rules(documents), 40), (ngram_join.one_of_each(documents), 30),
                             (balanced_mix.mixed(documents, (1,)), 40)):
        assert result.columns == documents.columns
        rows = result.collect()
        assert len(rows) >= smallest
        assert all(r[n] == n for r in rows for n in names)
        assert all((expected[r.doc_id] or "").startswith(r.text or "") for r in rows)
        assert result.limit(0).collect() == []
    empty = documents.limit(0)
    for result in (line_quality.apply_quality_rules(empty), ngram_join.one_of_each(empty), balanced_mix.mixed(empty, (1,))):
        assert result.columns == documents.columns and result.collect() == []


def test_rows_are_divided_without_a_loss(spark):
    rows = spark.range(5000).withColumn("bits", F.lit(1))
    touched, untouched = divided(rows, "id", rows.filter("id % 7 = 0"))
    assert touched.filter("id % 7 = 0").count() == 715
    assert touched.count() < 730 and touched.union(untouched).distinct().count() == 5000
