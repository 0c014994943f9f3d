"""Wind-farm telemetry and power forecasting on Apache Spark.

Jobs are defined in ``plans`` and ``streaming``. They are built from ``sources`` (tables, files and
stores), ``operators`` (DataFrame transformations), ``model`` (the forecasting network) and
``functions`` (SQL expression builders).
"""

import sys

from pyspark import cloudpickle

from gustline.config import (
    TURBINE,
    WEATHER_MAST,
    Grid,
    RecordType,
    Training,
    Upkeep,
    Windows,
)

__all__ = [
    "TURBINE",
    "WEATHER_MAST",
    "Grid",
    "RecordType",
    "Training",
    "Upkeep",
    "Windows",
]

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
