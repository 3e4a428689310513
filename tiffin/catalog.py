"""Registry of the jobs that can be run by name.

A job is a public function in one of the modules below whose required parameters are ``spark`` and ``source_dir``.
"""

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from tiffin.audits import constraints, feeds, late_arrivals, loads, orders
from tiffin.models import (
    anomalies,
    forecast,
    predictions,
    ratings,
    recommendations,
    segments,
)
from tiffin.plans import flatten, intake, replays, requeue, runs, updates
from tiffin.reports import couriers, customers, finance, menus, operations, sales
from tiffin.streaming import replays as streams

Job = Callable[..., DataFrame]

_MODULES = (
    *(runs, replays, requeue, updates, intake, flatten),
    *(constraints, feeds, loads, orders, late_arrivals),
    *(sales, finance, couriers, operations, menus, customers),
    streams,
    *(ratings, predictions, forecast, recommendations, segments, anomalies),
)


def _discover_jobs(module: ModuleType) -> Iterator[Job]:
    for name, member in vars(module).items():
        if (
            inspect.isfunction(member)
            and member.__module__ == module.__name__
            and not name.startswith("_")
        ):
            parameters = inspect.signature(member).parameters.values()
            required_params = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required_params == ["spark", "source_dir"]:
                yield member


JOBS: dict[str, Job] = {
    job.__name__: job for module in _MODULES for job in _discover_jobs(module)
}
