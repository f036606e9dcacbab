"""The raw extract: eleven Parquet files that hold the 22 tables, and two write request logs.

The rows have not been validated. Each file may also be a folder of Parquet part files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.schema import TABLES
from wardlake.sources.folder import Folder
from wardlake.sources.tables import Tables

FILE_SCHEMAS = {
    "catalogo": """id bigint, tabla string, nombre string, horainicio string, horafin string,
        atc string, descripcion string, preciounitario decimal(10,2)""",
    "persona": """id_persona bigint, ci string, nombre string, apellidopaterno string,
        apellidomaterno string, genero string""",
    "personacontacto": """id_personacontacto bigint, id_persona bigint, id_contacto bigint,
        fechainicio date, fechafin date, numero string, id_tipocontacto bigint""",
    "personalmedico": """id_personalmedico bigint, id_persona bigint, id_especialidad bigint,
        id_turno bigint, contrataciones array<struct<id_contratacion: bigint, fechainicio: date,
        salario: decimal(10,2), fechafin: date>>""",
    "cita": """id_cita bigint, id_persona bigint, id_medico bigint, estado string,
        fechahora timestamp_ntz""",
    "detallecita": """id_detallecita bigint, id_cita bigint, motivo string, id_metodopago bigint,
        pago decimal(10,2), id_persona_historial bigint""",
    "receta": """id_receta bigint, id_detallecita bigint, id_medicamento bigint, cantidad int,
        dosis string""",
    "inventario": """id bigint, tabla string, id_unidad bigint, id_medicamento bigint, stock int,
        nombre string, recuentos array<struct<id_inventarioequipamiento: bigint, cantidad: int>>""",
    "habitacion": "id_habitacion bigint, numero string, disponible boolean",
    "hospitalizacion": """id_hospitalizacion bigint, id_paciente bigint, id_habitacion bigint,
        id_medico bigint, fechaingreso date, fechaalta date""",
    "resultadoexamen": """id_resultadoexamen bigint, id_persona bigint, id_tipoexamen bigint,
        resultado string""",
    "solicitud": """seq bigint, emitida timestamp_ntz, operacion string, lote bigint,
        id_persona bigint, id_medico bigint, id_habitacion bigint, id_contacto bigint,
        id_cita bigint, id_catalogo bigint, texto string, desde string, hasta string,
        importe string""",
    "solicitudalta": "seq bigint, emitida timestamp_ntz, id_hospitalizacion bigint, fecha string",
}

# Tables that share a file, with ``tabla`` as the discriminator column.
SHARED_FILES = {
    "especialidad": "catalogo",
    "metodopago": "catalogo",
    "tipoexamen": "catalogo",
    "tipocontacto": "catalogo",
    "unidad": "catalogo",
    "turno": "catalogo",
    "medicamento": "catalogo",
    "almacen": "inventario",
    "equipamiento": "inventario",
}

# Tables that are nested or denormalized into another table's file.
EMBEDDED_IN = {
    "contacto": "personacontacto",
    "contratacion": "personalmedico",
    "historialpersona": "detallecita",
    "inventarioequipamiento": "inventario",
}

MAX_BROADCAST_CATALOG_BYTES = 16 << 20


def file_of(table: str) -> str:
    return SHARED_FILES.get(table) or EMBEDDED_IN.get(table, table)


TABLE_FILES = tuple(dict.fromkeys(map(file_of, TABLES)))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read a write request log. Rows with the same ``seq`` are duplicates of one request."""
    return spark.read.schema(FILE_SCHEMAS["solicitud"]).parquet(path)


def conform_to_request_schema(df: DataFrame) -> DataFrame:
    """Conform requests to the log schema, filling missing argument columns with null."""
    return df.to(StructType.fromDDL(FILE_SCHEMAS["solicitud"]))


class Extract(Tables):
    """A folder of raw files exposed as the 22 tables. Files are opened lazily.

    If ``only_parts`` is given, only the listed part files are read and any others are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        only_parts: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._only_parts = only_parts
        self._files: dict[str, DataFrame] = {}

    @property
    def origin(self) -> str:
        return Folder(self.spark, self.folder).uri()

    def file(self, name: str) -> DataFrame:
        """Read a raw file with its declared schema."""
        if name not in self._files:
            default_paths = [f"{self.folder}/{name}.parquet"]
            paths = (
                default_paths if self._only_parts is None else self._only_parts[name]
            )
            self._files[name] = self.spark.read.schema(FILE_SCHEMAS[name]).parquet(
                *paths
            )
        return self._files[name]

    def parts(self, name: str) -> list[str]:
        """List the current part files of a raw file."""
        return Folder(self.spark, f"{self.folder}/{name}.parquet").paths()

    def requests(self) -> DataFrame:
        return self.file("solicitud")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw file as a stream that picks up part files as they arrive."""
        # A stream source must be a folder or a glob; the braces let a single file match too.
        escaped_folder = re.sub(r"([*?\[\]{}])", r"\\\1", self.folder)
        reader = self.spark.readStream.schema(FILE_SCHEMAS[name])
        # By default Spark skips files a week older than the newest, which would drop late data.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{escaped_folder}/{{{name}.parquet}}")

    def __getitem__(self, name: str) -> DataFrame:
        table = TABLES[name]
        if name in SHARED_FILES:
            df = self.file(SHARED_FILES[name]).filter(f"tabla = '{name}'")
            df = df.withColumnRenamed("id", table.key)
        elif name == "contacto":
            df = self.contact_links().select(*table.columns).distinct()
        elif name == "contratacion":
            df = self.doctor_contracts()
        elif name == "historialpersona":
            df = self.filed_charges().selectExpr("*", f"id_detallecita AS {table.key}")
        elif name == "inventarioequipamiento":
            df = self.equipment_counts()
        else:
            df = self.file(name)
        return df.selectExpr(*table.columns)

    def dimension(self, name: str) -> DataFrame:
        if SHARED_FILES.get(name) == "catalogo" and self._catalog_is_small:
            return F.broadcast(self[name])
        return self[name]

    @cached_property
    def _catalog_is_small(self) -> bool:
        catalog = Folder(self.spark, f"{self.folder}/catalogo.parquet")
        return catalog.size_in_bytes() <= MAX_BROADCAST_CATALOG_BYTES

    def keys(self, name: str) -> DataFrame:
        if name == "contacto":
            return self.contact_links().select("id_contacto").distinct()
        return super().keys(name)

    def contact_links(self) -> DataFrame:
        return self.file("personacontacto").filter("id_contacto IS NOT NULL")

    def doctor_contracts(self) -> DataFrame:
        doctor_cols = ["id_personalmedico", "id_persona", "id_especialidad"]
        return _explode_structs(
            self.file("personalmedico"), "contrataciones", doctor_cols
        )

    def doctors_with_any_contract(
        self, flag: str, cond: Callable[[Column], Column]
    ) -> DataFrame:
        matches = F.exists(
            "contrataciones", lambda contract: contract.isNotNull() & cond(contract)
        )
        has_match = F.coalesce(matches, F.lit(False))
        columns = TABLES["personalmedico"].columns
        return self.file("personalmedico").select(*columns, has_match.alias(flag))

    def filed_charges(self) -> DataFrame:
        charges = self.file("detallecita").filter("id_persona_historial IS NOT NULL")
        return charges.withColumnRenamed("id_persona_historial", "id_persona")

    def equipment_counts(self) -> DataFrame:
        equipment = self.file("inventario").filter("tabla = 'equipamiento'")
        equipment = equipment.withColumnRenamed("id", "id_equipamiento")
        return _explode_structs(
            equipment, "recuentos", ["id_equipamiento", "id_unidad", "nombre"]
        )


def _explode_structs(
    df: DataFrame, array_col: str, parent_cols: list[str]
) -> DataFrame:
    """Explode ``array_col`` into one flattened row per non-null struct, keeping ``parent_cols``."""
    exploded = df.selectExpr(*parent_cols, f"explode({array_col}) AS element")
    return exploded.filter("element IS NOT NULL").selectExpr(*parent_cols, "element.*")
