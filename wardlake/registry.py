"""Registry of all queries and jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlake import (
    analytics,
    identity,
    metrics,
    models,
    plans,
    quality,
    reports,
    streaming,
    writes,
)

PACKAGES = (
    plans,
    quality,
    writes,
    identity,
    reports,
    metrics,
    analytics,
    streaming,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
