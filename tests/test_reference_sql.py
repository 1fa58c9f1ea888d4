"""Every job with reference SQL returns exactly the rows DuckDB computes over the same tables."""

from pathlib import Path

import pytest

from shardshift.jobs import catalog, ledger, plan, runs, streams, writes
from tests.oracle import compare, duck

SQL_DIR = Path(__file__).resolve().parent.parent / "shardshift" / "jobs" / "sql"
MODULES = [catalog, ledger, plan, runs, streams, writes]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, dataset):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{dataset}"
    df = job(name)(spark, data_dir)
    only_spark, only_duck = compare(df, duck(data_dir), (SQL_DIR / f"{name}.sql").read_text())
    assert not only_spark and not only_duck, (
        f"{name}: {sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}")
