import random

import pytest

from tabulary.llm import ngram_join
from tests.llm.rows import ODD, table, words


def shingles(text, n):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def brute_force(texts, n, percent):
    """Component of each text by comparing all pairs."""
    sets = [shingles(t, n) for t in texts]
    label = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if label[i] != label[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def families(rng):
    """Texts with copies of many degrees of likeness."""
    texts = list(ODD)
    for _ in range(12):
        base = words(rng, rng.choice([4, 30, 90, 300]))
        for _ in range(rng.choice([1, 2, 8])):
            copy = base[:]
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_equals_comparing_all_pairs(spark, n, percent):
    texts = families(random.Random(n))
    got = ngram_join.similar_documents(table(spark, texts), words=n, percent=percent).collect()
    assert sorted(map(tuple, got)) == brute_force(texts, n, percent)


def test_a_group_split_into_blocks_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    texts = families(random.Random(8))
    got = ngram_join.similar_documents(table(spark, texts)).collect()
    assert sorted(map(tuple, got)) == brute_force(texts, 3, 90)


def test_one_of_each_group_stays(spark):
    base = " ".join(words(random.Random(1), 100))
    texts = [base, base + " end", None, "", "other words here", base]
    kept = ngram_join.one_of_each(table(spark, texts))
    assert kept.columns == table(spark, []).columns
    left = [r.text for r in kept.collect()]
    assert len(left) == 4 and sum(t in (base, base + " end") for t in left) == 1


def test_empty_table(spark):
    assert ngram_join.similar_documents(table(spark, [])).collect() == []


def test_sets_whose_shared_part_is_equal_or_contained_are_linked():
    import numpy as np
    from tabulary.llm.ngram_join import group_links
    rng = np.random.default_rng(4)
    for _ in range(300):
        families = [rng.choice(400, 20, replace=False) for _ in range(3)]
        sets = [np.unique(np.append(f[rng.random(20) > 0.1], rng.integers(1000, 9000, rng.integers(0, 3)))).astype(np.uint64)
                for f in families for _ in range(3)]
        want = list(range(len(sets)))
        for _ in sets:
            for i, x in enumerate(sets):
                for j, y in enumerate(sets):
                    both = len(np.intersect1d(x, y))
                    if 100 * both >= 80 * (len(x) + len(y) - both):
                        want[i] = min(want[i], want[j])
        assert group_links(sets, np.full(len(sets), -1), 80).tolist() == want


def test_counting_common_ngrams_needs_little_memory():
    import tracemalloc
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(5)
    texts = pa.array([" ".join(map(str, rng.integers(10 ** 6, size=500))) + " the same end" for _ in range(6000)])
    tracemalloc.start()
    found = list(ngram_join.common_words_and_ngrams(texts, 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [n.tolist() for is_gram, _, n in found if is_gram] == [[6000]]
    assert peak < 8 * texts.nbytes


@pytest.mark.parametrize(("limit", "value"), [("HELD_BYTES", 2000), ("GROUP_NGRAMS", 1000)])
def test_large_groups_are_compared_in_parts(monkeypatch, limit, value):
    import numpy as np
    rng = np.random.default_rng(6)
    bases = [rng.choice(10 ** 6, 60, replace=False) for _ in range(9)]
    sets = [np.unique(np.append(bases[i % 9][rng.random(60) > 0.04], rng.integers(10 ** 6, 10 ** 7, i % 3))).astype(np.uint64)
            for i in range(120)]
    for half in (np.full(120, -1), np.arange(120) % 2):
        whole = ngram_join.group_links(sets, half, 90)
        monkeypatch.setattr(ngram_join, limit, value)
        assert ngram_join.group_links(sets, half, 90).tolist() == whole.tolist() != list(range(120))
        monkeypatch.undo()
