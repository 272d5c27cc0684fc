"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from churnlens.plans.features import queries as features
from churnlens.plans.loading import queries as loading
from churnlens.plans.monitoring import queries as monitoring
from churnlens.plans.risk import queries as risk
from churnlens.plans.serving import queries as serving
from churnlens.plans.subscribers import queries as subscribers
from churnlens.plans.training import queries as training


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


QUERIES = discover_queries(
    loading, features, training, risk, serving, monitoring, subscribers
)
