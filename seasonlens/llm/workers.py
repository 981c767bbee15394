"""Python workers of a Spark application: the modules they import and the model they hold."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ship_package(spark: SparkSession) -> None:
    """Send the package's modules to every executor, once for each application."""
    _ship(spark.sparkContext.applicationId)


@lru_cache(maxsize=None)
def _ship(application: str) -> None:
    archive = os.path.join(tempfile.mkdtemp(prefix="modules-"), f"{os.path.basename(PACKAGE)}.zip")
    with zipfile.ZipFile(archive, "w") as packed:
        for folder, _, names in os.walk(PACKAGE):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    packed.write(path, os.path.relpath(path, os.path.dirname(PACKAGE)))
    SparkSession.getActiveSession().sparkContext.addPyFile(archive)


_model: dict[tuple, Any] = {}


def only_model(build: Callable, given: Hashable) -> Any:
    """``build(given)``, kept until another model is asked for.

    Workers outlive the stages of a job, so they drop one stage's model before they build the next one's.
    """
    if (build, given) not in _model:
        _model.clear()
        _model[build, given] = build(given)
    return _model[build, given]
