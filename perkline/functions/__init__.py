"""Column expressions shared by the jobs; all run inside the JVM except
:func:`perkline.functions.labels.canonical_label`, which needs Unicode
normalisation and is applied to aggregated label tables only."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of a module by value when Spark sends them to
    Python workers, so executors need not have this package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
