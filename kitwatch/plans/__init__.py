"""Predefined queries over a study's tables, each a function of ``(spark, folder, settings)``.

Settings default to ``panel.PANEL_SETTINGS``. Queries that publish output write it under the
settings' ``output_root`` or, if that is unset, under a new path in the cluster's shared folder.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kitwatch.plans import (
    delivery,
    exports,
    files,
    models,
    report,
    roster,
    streams,
    wearables,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (
            report,
            roster,
            files,
            delivery,
            exports,
            wearables,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
