"""Every plan function with a ``<NAME>_SQL`` twin must equal it on real and odd tables."""

import importlib
import pkgutil

import pytest

import tessera.plans
from tests.compare import assert_same, data_dir


def _pairs():
    out = []
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        mod = importlib.import_module(f"tessera.plans.{info.name}")
        for name in dir(mod):
            fn = getattr(mod, name)
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if callable(fn) and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=f"{info.name}.{name}"))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_sql(spark, fn, sql, scale):
    root = data_dir(scale)
    assert_same(fn(spark, root), sql, root)
