"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tokenledger.plans import (
    activity,
    balances,
    compliance,
    estimates,
    fetching,
    holders,
    ingest,
    network,
    predictions,
    publishing,
    quality,
    reports,
    streams,
    supply,
    wallets,
)

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    ingest,
    fetching,
    publishing,
    quality,
    supply,
    activity,
    wallets,
    balances,
    holders,
    compliance,
    reports,
    network,
    estimates,
    predictions,
    streams,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in discover_queries(module).items()
}
