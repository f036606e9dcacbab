"""Writable, versioned storage for the hospital tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardlake.schema import TABLES
from wardlake.session import new_shared_folder
from wardlake.sources.extract import TABLE_FILES, Extract
from wardlake.sources.folder import Folder
from wardlake.sources.store import VERSIONS_DIR, TableStore
from wardlake.sources.tables import Tables

Source = str | Tables

# Metadata keys for the listings of an extract's part files: those read in place, and all known.
BASE_PARTS = "extract.base"
KNOWN_PARTS = "extract.known"


class Database(TableStore, Tables):
    """A table store that holds the 22 tables.

    It is either populated by a load or created as an overlay on an extract with ``over``. An
    overlay reads the part files that existed at its creation in place, so no large table is copied.
    Files that arrive later do not affect published versions; ``writes.deliveries`` ingests them.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        super().__init__(spark, folder, version)
        self.has_copies = BASE_PARTS in self.notes

    @classmethod
    def over(cls, extract: Extract, folder: str | None = None) -> Database:
        """Open the database in ``folder``, initializing it from ``extract`` if it does not exist.

        If ``folder`` is omitted, a new one is created under ``spark.checkpoint.dir``.
        """
        db = cls(extract.spark, folder or new_shared_folder(extract.spark, "database"))
        if db.version:
            return db
        listing = db.stage_listing({file: extract.parts(file) for file in TABLE_FILES})
        db.publish(
            [], {"extract": extract.origin, BASE_PARTS: listing, KNOWN_PARTS: listing}
        )
        return cls(db.spark, db.folder)

    @property
    def origin(self) -> str:
        return f"{self.uri} at version {self.version}"

    def require_loaded(self) -> None:
        """Raise unless the database was populated by a load, which guarantees unique keys."""
        if self.has_copies or not self.version:
            raise ValueError(f"{self.folder} is not a database that a load has filled")

    def listing(self, metadata_key: str) -> dict[str, list[str]]:
        return json.loads(self._versions.read_text(self.notes[metadata_key]))

    def stage_listing(self, parts: Mapping[str, Sequence[str]]) -> str:
        """Write a part listing to a separate file, so manifests only need to store its name."""
        name = f"parts-{uuid.uuid4().hex}.json"
        self._versions.create_text(name, json.dumps(parts))
        return name

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def dimension(self, name: str) -> DataFrame:
        return self._base.dimension(name) if self._is_untouched(name) else self[name]

    def keys(self, name: str) -> DataFrame:
        if self._is_untouched(name):
            return self._base.keys(name)
        keys_df = super().keys(name)
        return self.without_copies(keys_df) if name == "contacto" else keys_df

    def contact_links(self) -> DataFrame:
        """Return contact links. Extract links keep their denormalized, possibly conflicting values."""
        if self._base is None:
            return super().contact_links()
        if self._is_untouched("personacontacto"):
            return self._base.contact_links()
        key = TABLES["personacontacto"].key
        base_df = self._base.contact_links().select(key, "numero", "id_tipocontacto")
        added_df = super().contact_links().join(base_df, key, "left_anti")
        return self["personacontacto"].join(base_df, key).unionByName(added_df)

    @cached_property
    def _base(self) -> Extract | None:
        if BASE_PARTS not in self.notes:
            return None
        return Extract(self.spark, self.notes["extract"], self.listing(BASE_PARTS))

    def _is_untouched(self, name: str) -> bool:
        return self._base is not None and not self.has(name)

    def _initial_rows(self, table: str) -> DataFrame | None:
        return self._base[table] if table in TABLES and self._base is not None else None


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a job's source: an extract folder, a database folder, or a ``Tables`` instance.

    Append a version to pin a database, for example ``FOLDER@7``.
    """
    if isinstance(source, Tables):
        return source
    folder, _, version = str(source).rpartition("@")
    if folder and version.isdecimal() and Folder(spark, folder).has(VERSIONS_DIR):
        return Database(spark, folder, int(version))
    if Folder(spark, str(source)).has(VERSIONS_DIR):
        return Database(spark, source)
    return Extract(spark, source)
