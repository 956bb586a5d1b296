"""Registry of the named queries in ``fulfil.plans``, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from fulfil.plans import (
    audits,
    change_feed,
    dashboards,
    deliveries,
    forecasts,
    loads,
    preparation,
    replenishment,
    sales,
    shipping,
    stock,
    suppliers,
    warehouses,
)

_TOPICS = (
    preparation,
    audits,
    loads,
    sales,
    deliveries,
    shipping,
    warehouses,
    stock,
    replenishment,
    suppliers,
    forecasts,
    dashboards,
    change_feed,
)


class Query(NamedTuple):
    topic: str
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    def accepts(self, parameter: str) -> bool:
        return parameter in inspect.signature(self.run).parameters


QUERIES = {
    name: Query(
        topic.__name__.rpartition(".")[2],
        member,
        vars(topic).get(f"{name.upper()}_SQL"),
    )
    for topic in _TOPICS
    for name, member in vars(topic).items()
    if inspect.isfunction(member)
    and member.__module__ == topic.__name__
    and name[0] != "_"
}
