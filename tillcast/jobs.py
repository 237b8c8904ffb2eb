"""Job registry. A job is a public function in these modules whose first parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillcast.plans.features import (
    compact,
    encodings,
    regression,
    series,
    splits,
    weather,
    wide,
)
from tillcast.plans.forecasts import (
    baseline,
    chain,
    comparison,
    ensembles,
    history_models,
    independent,
    linear,
    network_search,
    networks,
    ranges,
    shop_models,
)
from tillcast.plans.ingest import (
    csv_import,
    exports,
    incremental,
    master,
    merging,
    staging,
    validation,
)
from tillcast.plans.reports import (
    events,
    exploration,
    profiles,
    relations,
    seasons,
    unusual_days,
)
from tillcast.plans.scoring import handed_in, strengths
from tillcast.streaming import arrivals, monitors

Job = Callable[..., DataFrame]

JOB_CATEGORIES = {
    "Ingest": (csv_import, exports, staging, validation, merging, master, incremental),
    "Reports": (profiles, seasons, events, relations, unusual_days, exploration),
    "Features": (series, encodings, weather, splits, regression, compact, wide),
    "Forecasts": (
        baseline,
        history_models,
        ranges,
        shop_models,
        linear,
        independent,
        chain,
        ensembles,
    ),
    "Networks": (networks, network_search, comparison),
    "Scoring": (handed_in, strengths),
    "Streams": (arrivals, monitors),
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member) and member.__module__ == module.__name__
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all categories, keyed by name."""
    return discover_jobs(
        *(module for modules in JOB_CATEGORIES.values() for module in modules)
    )


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
