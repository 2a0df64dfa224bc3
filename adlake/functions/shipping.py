"""Make executor-side Python code self-contained.

Functions that run inside Python workers (pandas UDFs, grouped-state functions, data source readers)
are pickled by value, so executors need only the standard scientific stack, not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value when sent to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
