"""Shipping of Python functions that run inside Spark tasks."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise functions of ``module_name`` by value, so Python workers need not import the package.

    Clusters that install the package on every executor work either way.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
