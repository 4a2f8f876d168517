"""Rearranged texts, held against a plain version that searches for its cuts."""

import hashlib
import random
import re

import numpy as np
import pytest

from tabulary.llm import fill_in_middle as fim
from tests.llm.rows import ODD, table


def plainly(doc_id, text, percent=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_parts_are_moved_and_can_be_put_back(spark, percent):
    rng = random.Random(5)
    signs = ["\n", "\n", "é", "日本", "a b", "🙂", "\r", "<", "P>", "<S", "\x85", "<M>" if percent < 100 else "M>"]
    texts = [*ODD, "no end\n", "\n" * 5000, "a <S> b\nc", "x\n" * 40_000, *(
        "".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(500))]
    got = fim.fill_in_middle(table(spark, texts), percent=percent).withColumn("back", fim.restored()).collect()
    assert len(got) == len(texts)
    for row in got:
        assert tuple(row.fim) == plainly(row.doc_id, texts[row.doc_id], percent)
        assert row.back == (texts[row.doc_id] or "")


@pytest.mark.parametrize("bound", [1, 20, 30_000])
def test_ranks_find_their_numbers_exactly(bound):
    rng = np.random.default_rng(1)
    for numbers in (np.arange(5000) * 7, np.cumsum(rng.integers(0, 50, 5000)), np.cumsum(rng.integers(0, 9, 3000) ** 6),
                    np.zeros(100, np.int64), np.array([5]), np.zeros(0, np.int64)):
        index = fim.RankIndex.fit(numbers, bound)
        assert np.array_equal(index[np.arange(len(numbers))], numbers)
        assert np.abs(index.missed).max(initial=0) <= bound + 1
    assert len(fim.RankIndex.fit(np.arange(5000) * 7).first) == 1


def test_no_documents_and_null_ids(spark):
    assert fim.fill_in_middle(table(spark, [])).collect() == []
    rows = spark.createDataFrame([(None, "a\nb"), (None, "a\nb")], "doc_id bigint, text string")
    one, other = fim.fill_in_middle(rows).collect()
    assert one.fim == other.fim
