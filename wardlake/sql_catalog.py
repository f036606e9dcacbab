"""Register the hospital tables, views and functions in Spark SQL under their standard names."""

from __future__ import annotations

from datetime import datetime
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics.laboratory import register_measurements_udtf
from wardlake.metrics.sql_functions import (
    define_functions,
    function_metrics,
    function_views,
)
from wardlake.reports.views import VIEWS
from wardlake.schema import TABLES
from wardlake.sources import Database, Source, Tables, TableStore, open_tables
from wardlake.sources.store import set_publish_listener


class SqlCatalog:
    """A session's temp views and functions for one source. They track a database unless pinned.

    Changes published by a job in this application are visible by the time that job returns. Staged
    changes are never visible, and a query keeps reading the version it was built against.
    """

    def __init__(
        self, spark: SparkSession, source: Source, now: datetime | None = None
    ):
        self._spark = spark
        self._now = now
        self._lock = RLock()
        db = open_tables(spark, source)
        self._follows = isinstance(db, Database) and not db.is_pinned
        self._shown = Database(spark, db.folder) if self._follows else db
        self._show(self._shown, list(TABLES))
        define_functions(spark, function_metrics(self._shown, now))
        register_measurements_udtf(spark)
        set_publish_listener(spark, self._published)

    def sql(self, statement: str, **arguments) -> DataFrame:
        """Like ``spark.sql``, but safe while other applications or threads are writing.

        The catalog is refreshed first, and all names in the statement resolve to the same version.
        """
        with self._lock:
            self.refresh()
            return self._spark.sql(statement, arguments)

    def refresh(self) -> None:
        """Update the views to the latest version published by any writer."""
        if not self._follows:
            return
        with self._lock:
            current = self._shown
            latest = Database(self._spark, self._shown.folder)
            if changed := [
                name for name in TABLES if latest.parts(name) != current.parts(name)
            ]:
                self._show(latest, changed)
            self._shown = latest

    def _published(self, store: TableStore) -> None:
        if self._follows and store.uri == self._shown.uri:
            self.refresh()

    def _show(self, db: Tables, table_names: list[str]) -> None:
        """Register temp views, building all plans first so a failure leaves the views unchanged."""
        plans = {name: db[name] for name in table_names}
        plans |= {name: build(self._spark, db) for name, build in VIEWS.items()}
        plans |= function_views(function_metrics(db, self._now))
        for name, df in plans.items():
            df.createOrReplaceTempView(name)


def register_hospital(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> SqlCatalog:
    """Make the 22 tables, the four views and the functions available to ``spark.sql``.

    This only needs to be called once, as the views reflect later writes to a database. Registering
    another source in the same session replaces the existing registrations.
    """
    return SqlCatalog(spark, source, now)
