"""Make the package's Python-worker functions run on executors without installing it."""

from __future__ import annotations

import sys


def ship_package_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    Clusters that install the package on every executor do not need this; it
    keeps ``applyInPandasWithState`` and ``mapInPandas`` steps working when the
    package is only importable on the driver.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["pedalcast"])
