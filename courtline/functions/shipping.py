"""Shipping Python helpers to executors that do not have this package installed."""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Serialise functions of ``module`` by value when Spark sends them to Python workers.

    Grouped pandas functions are normally pickled by reference, which requires
    the package on every executor. Shipping by value lets the jobs run on a
    cluster where only the driver has the package; third-party imports such as
    numpy are still resolved on the executor.
    """
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
