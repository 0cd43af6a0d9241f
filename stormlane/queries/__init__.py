"""Entry points that expose every analysis, job and live service as a ``(spark, data_dir) -> DataFrame`` function.

``data_dir`` contains the raw tables. Jobs run from here write to a scratch directory; to persist their output,
call them from ``stormlane.jobs`` or ``stormlane.streaming`` with your own output directory. The ``sql`` directory
contains plain SQL equivalents of most queries.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stormlane.queries import analyses, places, predictions, replays, tables

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (tables, analyses, places, predictions, replays)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
