"""Serialization of the Python functions that run on executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def runs_in_task(function: Callable) -> Callable:
    """Pickle the function's module by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
