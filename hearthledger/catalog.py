"""Job registry, keyed by job name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthledger.cashflow import jobs as cashflow
from hearthledger.feeds import jobs as feeds
from hearthledger.macro import jobs as macro
from hearthledger.plans import bootstrap, constraints, marts, runs
from hearthledger.portfolio import jobs as portfolio
from hearthledger.securities import jobs as securities
from hearthledger.streaming import jobs as streaming
from hearthledger.workbooks import jobs as workbooks

Job = Callable[..., DataFrame]

_MODULES = (
    runs,
    marts,
    bootstrap,
    constraints,
    workbooks,
    feeds,
    cashflow,
    securities,
    portfolio,
    macro,
    streaming,
)


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in the job modules that take ``spark`` and ``input_dir`` first."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }
