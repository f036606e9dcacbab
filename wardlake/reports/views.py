"""Expose reports as SQL temporary views."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wardlake.sources import Source

Report = Callable[[SparkSession, Source], DataFrame]

# Maps each view name to its undecorated report function, which does not register a view.
VIEWS: dict[str, Report] = {}


def sql_view(view_name: str) -> Callable[[Report], Report]:
    """Decorate a report so that it also registers its result as the temp view ``view_name``."""

    def decorator(report: Report) -> Report:
        @wraps(report)
        def wrapper(spark: SparkSession, source: Source) -> DataFrame:
            df = report(spark, source)
            df.createOrReplaceTempView(view_name)
            return df

        VIEWS[view_name] = report
        return wrapper

    return decorator
