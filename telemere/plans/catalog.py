"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from telemere.plans import (
    buildings,
    data_audits,
    file_loads,
    live_tables,
    log_audits,
    log_loads,
    models,
    sensors,
    steps,
    stored_tables,
)

Plan = Callable[[SparkSession, str], DataFrame]

_LOAD_MODULES = (file_loads, log_loads, steps, stored_tables, live_tables)
_REPORT_MODULES = (log_audits, data_audits, sensors, buildings, models)

PLANS: dict[str, Plan] = {
    name: function
    for module in (*_LOAD_MODULES, *_REPORT_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(plan: Plan) -> str | None:
    """Return a plan's reference SQL, or None if its result is approximate or otherwise not exactly defined."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
