"""Every ready-made job that has a SQL statement of its result must agree with it.

Jobs are found by convention: a function ``name(spark, base_dir)`` in a module
of :mod:`flowlens.plans` with a constant ``NAME_SQL`` beside it. Each runs on
the regular tables and on the small table set with nulls, repeats and odd keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import flowlens.plans
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark


def _jobs():
    found = []
    for info in pkgutil.iter_modules(flowlens.plans.__path__):
        module = importlib.import_module(f"flowlens.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(module, attr), id=fn.__name__))
    return found


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), _jobs())
def test_job_matches_sql(spark, data_root, which, job, sql):
    base = f"{data_root}/{which}"
    result = job(spark, base)
    con = duck_connection(base)
    expected = rows_of_duck(con, sql)
    assert_same_rows(rows_of_spark(result), expected, result.columns)
