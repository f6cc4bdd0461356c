"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all ``(spark, source, ...) -> DataFrame`` functions in the job packages, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs.update(inspect.getmembers(module, is_job))
    return dict(sorted(jobs.items()))


def is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return takes_source and signature.return_annotation is DataFrame
