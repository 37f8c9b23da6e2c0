"""Every job with expected-result SQL matches DuckDB running that SQL on the same tables."""

from __future__ import annotations

import inspect
import os

import pytest

from contrail.operators import duckdb_sql as operators_sql
from contrail.plans import jobs, refresh
from contrail.plans import duckdb_sql as plans_sql
from contrail.sources import duckdb_sql as sources_sql
from tests.conftest import data_root, duck_over
from tests.helpers import bag

SPECIAL = {"flights_view": "FLIGHTS_VIEW_ROWS"}
HELPERS = {"star", "view", "staged", "landed", "read_table", "workspace", "checkpoint_root", "build_star", "load_landed", "run_warehouse", "publish_if_sound"}


def sql_pairs():
    pairs = []
    named = [(name, getattr(module, name)) for module in (jobs, refresh) for name in sorted(dir(module))]
    for name, fn in named:
        if name.startswith("_") or name in HELPERS or not inspect.isfunction(fn) or fn.__module__ not in (jobs.__name__, refresh.__name__):
            continue
        const = SPECIAL.get(name, name.upper())
        for mod in (plans_sql, operators_sql, sources_sql):
            if isinstance(getattr(mod, const, None), str):
                pairs.append((name, fn, getattr(mod, const)))
                break
    return pairs


PAIRS = sql_pairs()


def test_most_jobs_have_duckdb_sql():
    assert len(PAIRS) >= 70


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_over(folder)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_duckdb_sql(spark, folder, duck, name, job, sql):
    df = job(spark, folder)
    rel = duck.execute(sql)
    assert [c.upper() for c in df.columns] == [d[0].upper() for d in rel.description]
    assert bag(df.collect()) == bag(rel.fetchall())
