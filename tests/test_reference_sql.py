"""Every report that states its result as reference SQL is compared with it.

The SQL constants live beside the operators (``<NAME>_SQL``) and are run by
DuckDB over the same Parquet tables; the job of the same name runs on Spark
with default parameters.  Both the regular and the deliberately irregular
table folders are checked.
"""

import importlib
import pkgutil

import pytest

import lendlake.operators as ops_pkg
from lendlake.plans import batches, jobs

from oracle import assert_same, data_dir, duck


def reference_sql() -> dict[str, str]:
    found = {}
    for info in pkgutil.iter_modules(ops_pkg.__path__):
        mod = importlib.import_module(f"lendlake.operators.{info.name}")
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                found[attr[:-4].lower()] = value
    return found


CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    path = data_dir(folder)
    df = (getattr(jobs, name, None) or getattr(batches, name))(spark, path)
    assert_same(df, duck(path), sql)
