"""The interface through which every job reads the hospital tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.functions.text import fingerprint
from wardlake.operators.joins import skew_aware_join
from wardlake.schema import TABLES


class Tables(ABC):
    """Access to the 22 tables by name, plus commonly used joins between them.

    Sources that already store the data denormalized override the join methods.
    """

    # Whether the source may contain duplicate rows.
    has_copies = True

    @property
    def origin(self) -> str | None:
        """An identifier for the source, so a resumed job can verify that it has the same input."""
        return None

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return all rows of a table, including duplicates."""

    def records(self, name: str) -> DataFrame:
        """Return a table's rows for a load, which reads them twice.

        Sources that can contain malformed records include them and add two columns, both null for
        well-formed rows: ``damage`` (the error) and ``record`` (the raw text).
        """
        return self[name]

    def dimension(self, name: str) -> DataFrame:
        """Return a lookup table, with a broadcast hint if it is known to be small."""
        return self[name]

    def names(self, name: str) -> DataFrame:
        """Return a lookup table's key and its ``nombre`` column, aliased to the table name."""
        return self.dimension(name).selectExpr(TABLES[name].key, f"nombre AS {name}")

    def keys(self, name: str) -> DataFrame:
        """Return the unique keys of a parent table, for foreign key lookups."""
        return self.dimension(name).select(TABLES[name].key)

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``. This is a no-op if the source is known to have no duplicates."""
        return df.distinct() if self.has_copies else df

    def prescriptions(self, *columns: str) -> DataFrame:
        """Return deduplicated prescriptions. Only the id and ``columns`` are read and shuffled."""
        return self.without_copies(self["receta"].select("id_receta", *columns))

    def exam_results(self, *derived_cols: Column) -> DataFrame:
        """Return deduplicated exam results that have an id, with ``derived_cols`` but no text."""
        results = self["resultadoexamen"].filter("id_resultadoexamen IS NOT NULL")
        df = results.select("*", *derived_cols).withColumn(
            "resultado", fingerprint("resultado")
        )
        return self.without_copies(df).drop("resultado")

    def doctors(self, *columns: str) -> DataFrame:
        """Return doctors keyed by ``id_medico``, the join key used by appointments and stays."""
        return self["personalmedico"].selectExpr(
            "id_personalmedico AS id_medico", *columns
        )

    def contact_links(self) -> DataFrame:
        """Return links that reference a contact, with its ``numero`` and ``id_tipocontacto``."""
        contacts = self["contacto"]
        if self.has_copies:
            grouped = contacts.groupBy("id_contacto")
            deduplicated = grouped.agg(
                F.expr("max(struct(numero, id_tipocontacto)) AS contact")
            )
            contacts = deduplicated.select("id_contacto", "contact.*")
        return skew_aware_join(
            self["personacontacto"], contacts, ["id_contacto"], "inner"
        )

    def doctor_contracts(self) -> DataFrame:
        """Return contracts with their doctor's ``id_persona`` and ``id_especialidad``."""
        doctors = self["personalmedico"].drop("id_turno")
        return self["contratacion"].join(doctors, "id_personalmedico")

    def doctors_with_any_contract(
        self, flag: str, cond: Callable[[Column], Column]
    ) -> DataFrame:
        """Return all doctors, with a ``flag`` column that is true if any contract meets ``cond``."""
        contracts = self["contratacion"].select(F.struct("*").alias("contract"))
        matching_ids = contracts.filter(cond(F.col("contract"))).select(
            "contract.id_personalmedico"
        )
        flags = matching_ids.distinct().withColumn(flag, F.lit(True))
        return (
            self["personalmedico"]
            .join(flags, "id_personalmedico", "left")
            .fillna({flag: False})
        )

    def filed_charges(self) -> DataFrame:
        """Return charges recorded in a medical history, with its owner as ``id_persona``."""
        history = self["historialpersona"].select("id_detallecita", "id_persona")
        return history.join(self["detallecita"], "id_detallecita")

    def equipment_counts(self) -> DataFrame:
        """Return equipment counts with the equipment's ``id_unidad`` and ``nombre``."""
        return self["inventarioequipamiento"].join(
            self["equipamiento"], "id_equipamiento"
        )


class FrameTables(Tables):
    """Tables backed by caller-supplied DataFrames, for example from a metastore or JDBC."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = frames

    def __getitem__(self, name: str) -> DataFrame:
        table = TABLES[name]
        return (
            self._frames[name].select(*table.columns).to(StructType.fromDDL(table.ddl))
        )
