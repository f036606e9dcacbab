"""Schemas and constraints for the 22 hospital tables.

This is the single source of truth for constraints. Checks, loads and writes all derive from it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum
from itertools import groupby
from operator import attrgetter

GENDERS = ("Masculino", "Femenino", "Otro")

# Appointment statuses that jobs act on. The column is free text, so other values can occur.
COMPLETED = "Completada"
MISSED = "Ausente"
BOOKED = "Programada"
CANCELLED = "Anulada"


class Kind(Enum):
    """The logical data type of a column."""

    ID = "bigint"
    QUANTITY = "int"
    TEXT = "string"
    MONEY = "decimal(10,2)"
    FLAG = "boolean"
    DATE = "date"
    TIME = "time"
    TIMESTAMP = "timestamp_ntz"

    @property
    def spark_type(self) -> str:
        """The Spark storage type. Times of day are HH:MM:SS strings, which sort chronologically."""
        return "string" if self is Kind.TIME else self.value


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. Null violates only the ``required`` constraint."""

    name: str
    kind: Kind
    required: bool = True
    max_length: int | None = None
    parent: str | None = None
    unique: bool = False
    allowed: tuple[str, ...] = ()
    not_before: str | None = None


class Table:
    """A table schema with a generated primary key, ``id_<name>``, that is non-null and unique."""

    def __init__(self, name: str, *fields: Field):
        self.name = name
        self.key = f"id_{name}"
        self.fields = fields

    @property
    def all_fields(self) -> list[Field]:
        """All fields including the primary key, for input rows that already have a key."""
        return [Field(self.key, Kind.ID), *self.fields]

    @property
    def columns(self) -> list[str]:
        return [self.key, *(field.name for field in self.fields)]

    @property
    def ddl(self) -> str:
        types = [Kind.ID.spark_type, *(field.kind.spark_type for field in self.fields)]
        return ", ".join(
            f"{name} {data_type}" for name, data_type in zip(self.columns, types)
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def references_to(self, parent: str) -> list[str]:
        return [field.name for field in self.fields if field.parent == parent]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def depth(self) -> int:
        """Length of the longest foreign key chain; tables of equal depth are independent."""
        return max(
            (TABLES[field.parent].depth + 1 for field in self.foreign_keys), default=0
        )


def _text_field(name: str, max_length: int | None = None, **constraints) -> Field:
    return Field(name, Kind.TEXT, max_length=max_length, **constraints)


def _foreign_key(parent: str, name: str | None = None, **constraints) -> Field:
    return Field(name or f"id_{parent}", Kind.ID, parent=parent, **constraints)


def _end_date_field(name: str, start_column: str) -> Field:
    return Field(name, Kind.DATE, required=False, not_before=start_column)


TABLES = {
    table.name: table
    for table in (
        Table("especialidad", _text_field("nombre", 50)),
        Table("metodopago", _text_field("nombre", 50)),
        Table("tipoexamen", _text_field("nombre", 100)),
        Table("tipocontacto", _text_field("nombre", 255)),
        Table("unidad", _text_field("nombre", 100)),
        Table(
            "turno",
            _text_field("nombre", 50),
            Field("horainicio", Kind.TIME),
            Field("horafin", Kind.TIME),
        ),
        Table(
            "medicamento",
            _text_field("atc", 150, unique=True),
            _text_field("nombre", 100),
            _text_field("descripcion"),
            Field("preciounitario", Kind.MONEY),
        ),
        Table(
            "persona",
            _text_field("ci", 50, required=False, unique=True),
            _text_field("nombre", 100),
            _text_field("apellidopaterno", 100),
            _text_field("apellidomaterno", 100, required=False),
            _text_field("genero", 100, required=False, allowed=GENDERS),
        ),
        Table("contacto", _text_field("numero", 255), _foreign_key("tipocontacto")),
        Table(
            "personacontacto",
            _foreign_key("persona", required=False),
            _foreign_key("contacto", required=False),
            Field("fechainicio", Kind.DATE),
            _end_date_field("fechafin", "fechainicio"),
        ),
        Table(
            "personalmedico",
            _foreign_key("persona"),
            _foreign_key("especialidad"),
            _foreign_key("turno"),
        ),
        Table(
            "contratacion",
            _foreign_key("personalmedico"),
            Field("fechainicio", Kind.DATE),
            Field("salario", Kind.MONEY),
            _end_date_field("fechafin", "fechainicio"),
        ),
        Table(
            "cita",
            _foreign_key("persona"),
            _foreign_key("personalmedico", "id_medico"),
            _text_field("estado"),
            Field("fechahora", Kind.TIMESTAMP),
        ),
        Table(
            "detallecita",
            _foreign_key("cita"),
            _text_field("motivo"),
            _foreign_key("metodopago"),
            Field("pago", Kind.MONEY),
        ),
        Table("historialpersona", _foreign_key("persona"), _foreign_key("detallecita")),
        Table(
            "receta",
            _foreign_key("detallecita"),
            _foreign_key("medicamento"),
            Field("cantidad", Kind.QUANTITY),
            _text_field("dosis", 255),
        ),
        Table(
            "almacen",
            _foreign_key("medicamento"),
            _foreign_key("unidad"),
            Field("stock", Kind.QUANTITY),
        ),
        Table("equipamiento", _foreign_key("unidad"), _text_field("nombre", 100)),
        Table(
            "inventarioequipamiento",
            _foreign_key("equipamiento"),
            Field("cantidad", Kind.QUANTITY),
        ),
        Table("habitacion", _text_field("numero", 10), Field("disponible", Kind.FLAG)),
        Table(
            "hospitalizacion",
            _foreign_key("persona", "id_paciente"),
            _foreign_key("habitacion"),
            _foreign_key("personalmedico", "id_medico"),
            Field("fechaingreso", Kind.DATE),
            _end_date_field("fechaalta", "fechaingreso"),
        ),
        Table(
            "resultadoexamen",
            _foreign_key("persona"),
            _foreign_key("tipoexamen"),
            _text_field("resultado"),
        ),
    )
}


def table_named(name: str) -> Table:
    if name not in TABLES:
        raise ValueError(f"There are no tables named {name!r}")
    return TABLES[name]


def group_by_dependency_level(table_names: Iterable[str]) -> list[list[Table]]:
    """Group tables into topologically ordered levels; no table references its own or a later one."""
    get_depth = attrgetter("depth")
    tables = sorted(map(table_named, table_names), key=get_depth)
    return [list(group) for _, group in groupby(tables, key=get_depth)]


def rejected_table_name(name: str) -> str:
    """Return the name of the quarantine table for rows rejected while loading table ``name``."""
    return f"{name}_rejected"
