"""Job registry: the public functions of each domain's ``jobs`` module, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from rollbook.plans.catalogue import jobs as catalogue
from rollbook.plans.estimates import jobs as estimates
from rollbook.plans.grading import jobs as grading
from rollbook.plans.intake import jobs as intake
from rollbook.plans.models import jobs as models
from rollbook.plans.monitoring import jobs as monitoring
from rollbook.plans.quality import jobs as quality
from rollbook.plans.registration import jobs as registration
from rollbook.plans.reports import jobs as reports
from rollbook.plans.standing import jobs as standing
from rollbook.plans.warehouse import jobs as warehouse
from rollbook.streaming import jobs as streaming

JOB_MODULES = (
    warehouse,
    registration,
    grading,
    standing,
    reports,
    intake,
    quality,
    catalogue,
    monitoring,
    estimates,
    models,
    streaming,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*JOB_MODULES)
