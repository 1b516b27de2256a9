"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickledger.plans import (
    audits,
    dashboard,
    database_loads,
    fact_upkeep,
    messages,
    predictions,
    rehearsals,
    replays,
    runs,
    spend_reports,
    traffic_reports,
)

PLAN_MODULES = (
    runs,
    replays,
    rehearsals,
    fact_upkeep,
    database_loads,
    dashboard,
    spend_reports,
    traffic_reports,
    messages,
    audits,
    predictions,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
