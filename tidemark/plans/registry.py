"""Every named job: the public functions ``(spark, data_dir)`` of the plan modules, by their names."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import audits, customers, pipeline, quality, refine, reports, sketches, storage, streams, synth, trends

MODULES = (audits, customers, pipeline, quality, refine, reports, sketches, storage, streams, synth, trends)


def jobs_of(module) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The jobs that a module defines; helpers that return something else than rows are none."""
    found = {n: f for n, f in vars(module).items() if inspect.isfunction(f) and f.__module__ == module.__name__ and not n.startswith("_")}
    return {n: f for n, f in found.items() if [*inspect.signature(f).parameters] == ["spark", "data_dir"] and f.__annotations__.get("return") == "DataFrame"}


JOBS = {name: job for module in MODULES for name, job in jobs_of(module).items()}
