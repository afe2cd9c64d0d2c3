"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import checks, history, learning, live, market, refresh

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, in definition order."""
    return {
        name: function
        for module in (refresh, checks, market, history, live, learning)
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
