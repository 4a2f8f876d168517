"""Small document tables that the tests build, odd rows included."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, size string, node string"


def table(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names operators may use themselves."""
    rows = [(i, t, None, sources[i % len(sources)], None if t is None else len(t), 7, "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n)]


ODD = [None, "", " ", "\n\n", "one", "two words", "one", "É ß 日本語 🙂", "x" * 50_000, "a " * 20_000]
