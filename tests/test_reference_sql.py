"""Every query with reference SQL returns exactly what its SQL returns (DuckDB), on two table folders."""

from __future__ import annotations

import importlib

import pytest

from compare import diff
from seasonlens.plans.reference_sql import reference_sql

MODULES = [
    "seasonlens.plans.customer",
    "seasonlens.plans.campaign",
    "seasonlens.plans.contacts",
    "seasonlens.plans.products",
    "seasonlens.plans.quality",
    "seasonlens.plans.loading",
    "seasonlens.plans.features",
    "seasonlens.plans.model",
    "seasonlens.streaming.jobs",
]


def query(name):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    import os

    root = os.path.join(data_root, folder)
    problems = diff(query(name)(spark, root), SQL[name], root)
    assert not problems, "\n".join(problems)
