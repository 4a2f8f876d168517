"""Every job that has reference SQL beside its code returns the same rows as
that SQL run in DuckDB over the same tables."""

from pathlib import Path

import pytest

import tabulary.plans
from tabulary.plans import cafe, delivery, nightly, sales, statements, workforce
from tabulary.streaming import jobs as streams
from tests.compare import duck, same_rows
from tests.conftest import data_dir

SQL_DIR = Path(tabulary.plans.__file__).parent / "sql"
MODULES = [cafe, workforce, delivery, nightly, sales, statements, streams]


def job_for(name: str):
    for m in MODULES:
        f = getattr(m, f"{name}_job", None)
        if f is not None:
            return f
    raise LookupError(name)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_matches_reference_sql(spark, name, tables):
    root = str(data_dir() / tables)
    df = job_for(name)(spark, root)
    got = df.collect()
    cur = duck(root).execute((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert df.columns == cols
    ok, why = same_rows(got, want)
    assert ok, why
