"""Write operations, their target tables, and the casting and validation of their arguments."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.literals import LITERAL_PATTERNS, parse_literal
from wardlake.operators.key_sets import KeySet
from wardlake.quality.rules import MALFORMED, Rule, with_rejection_reason
from wardlake.schema import TABLES, Field, Kind
from wardlake.sources import Extract, Tables

REGISTER_SPECIALTY = "RegistrarEspecialidad"
INSERT_SPECIALTY = "InsertarEspecialidad"
ADD_PAYMENT_METHOD = "AgregarMetodoPago"
ASSIGN_CONTACT = "AsignarContactoPersona"
ADMIT = "HospitalizarPaciente"
ADMIT_IF_AVAILABLE = "RegistrarHospitalizacion"
RECORD_EXAM = "RegistrarResultadoExamen"
ASSIGN_SHIFT = "AsignarTurnoPersonal"
PROCEDURES = (
    REGISTER_SPECIALTY,
    INSERT_SPECIALTY,
    ADD_PAYMENT_METHOD,
    ASSIGN_CONTACT,
    ADMIT,
    ADMIT_IF_AVAILABLE,
    RECORD_EXAM,
    ASSIGN_SHIFT,
)

INSERT_APPOINTMENTS = "insert_cita"
INSERT_CHARGES = "insert_detallecita"
INSERT_CONTRACTS = "insert_contratacion"
INSERT_SHIFTS = "insert_turno"
BATCH_INSERTS = (INSERT_APPOINTMENTS, INSERT_CHARGES, INSERT_CONTRACTS, INSERT_SHIFTS)


@dataclass(frozen=True)
class WriteTarget:
    """A target table, the operations that write to it, and its column-to-argument mapping."""

    table: str
    operations: tuple[str, ...]
    arguments: Mapping[str, str]
    inserts: bool = True

    @property
    def fields(self) -> list[Field]:
        return [
            field for field in TABLES[self.table].fields if field.name in self.arguments
        ]

    @property
    def is_addressed(self) -> Column:
        """Predicate matching requests whose operation writes to this target."""
        return F.expr(f"operacion IN ({', '.join(map(repr, self.operations))})")

    def value(self, field: Field) -> Column:
        """Return the field's argument cast to the field's type, or null if it is malformed."""
        argument = self.arguments[field.name]
        if field.kind in LITERAL_PATTERNS:
            return parse_literal(argument, field.kind)
        return F.col(argument)

    def values(self) -> list[Column]:
        return [self.value(field).alias(field.name) for field in self.fields]


WRITE_TARGETS = (
    WriteTarget(
        "especialidad", (REGISTER_SPECIALTY, INSERT_SPECIALTY), {"nombre": "texto"}
    ),
    WriteTarget("metodopago", (ADD_PAYMENT_METHOD,), {"nombre": "texto"}),
    WriteTarget(
        "personacontacto",
        (ASSIGN_CONTACT,),
        {
            "id_persona": "id_persona",
            "id_contacto": "id_contacto",
            "fechainicio": "desde",
            "fechafin": "hasta",
        },
    ),
    WriteTarget(
        "hospitalizacion",
        (ADMIT, ADMIT_IF_AVAILABLE),
        {
            "id_paciente": "id_persona",
            "id_habitacion": "id_habitacion",
            "id_medico": "id_medico",
            "fechaingreso": "desde",
        },
    ),
    WriteTarget(
        "resultadoexamen",
        (RECORD_EXAM,),
        {
            "id_persona": "id_persona",
            "id_tipoexamen": "id_catalogo",
            "resultado": "texto",
        },
    ),
    WriteTarget(
        "personalmedico", (ASSIGN_SHIFT,), {"id_turno": "id_catalogo"}, inserts=False
    ),
    WriteTarget(
        "cita",
        (INSERT_APPOINTMENTS,),
        {
            "id_persona": "id_persona",
            "id_medico": "id_medico",
            "estado": "texto",
            "fechahora": "desde",
        },
    ),
    WriteTarget(
        "detallecita",
        (INSERT_CHARGES,),
        {
            "id_cita": "id_cita",
            "motivo": "texto",
            "id_metodopago": "id_catalogo",
            "pago": "importe",
        },
    ),
    WriteTarget(
        "contratacion",
        (INSERT_CONTRACTS,),
        {
            "id_personalmedico": "id_medico",
            "fechainicio": "desde",
            "salario": "importe",
            "fechafin": "hasta",
        },
    ),
    WriteTarget(
        "turno",
        (INSERT_SHIFTS,),
        {"nombre": "texto", "horainicio": "desde", "horafin": "hasta"},
    ),
)

# Output column of ``conform_types`` for each (text argument, target type) pair.
CONFORMED_COLUMNS = {
    ("texto", Kind.TEXT): "texto",
    ("desde", Kind.DATE): "fecha_desde",
    ("hasta", Kind.DATE): "fecha_hasta",
    ("desde", Kind.TIMESTAMP): "fechahora",
    ("desde", Kind.TIME): "hora_desde",
    ("hasta", Kind.TIME): "hora_hasta",
    ("importe", Kind.MONEY): "importe",
}
TEXT_ARGUMENTS = ("texto", "desde", "hasta", "importe")


def get_targets(operations: Collection[str]) -> list[WriteTarget]:
    """Return the write targets of the given operations, each restricted to those operations."""
    filtered_targets = (
        replace(
            target, operations=tuple(op for op in target.operations if op in operations)
        )
        for target in WRITE_TARGETS
    )
    return [target for target in filtered_targets if target.operations]


def get_target(operation: str) -> WriteTarget:
    return get_targets([operation])[0]


def validate(db: Tables, requests: DataFrame, target: WriteTarget) -> DataFrame:
    """Return the target's requests with a rejection ``reason``, which is null for valid rows."""
    typed_df = requests.filter(target.is_addressed).select(
        F.expr("struct(*) AS request"), *target.values()
    )
    parsed_columns = [
        field.name for field in target.fields if field.kind in LITERAL_PATTERNS
    ]
    format_rules = [
        Rule(
            MALFORMED,
            name,
            f"request.{target.arguments[name]} IS NOT NULL AND {name} IS NULL",
        )
        for name in parsed_columns
    ]
    validated_df = with_rejection_reason(
        typed_df, target.fields, lambda name: KeySet(db.keys(name)), format_rules
    )
    return validated_df.select("request.*", "reason")


def conform_types(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Cast each request's text arguments to their declared types and flag the invalid ones.

    Unused, null, too long and malformed arguments become null; ``bad_arguments`` lists those that
    are too long or malformed. Foreign keys and date ordering are not validated.
    """
    requests = Extract(spark, extract_dir).requests()
    supported_df = requests.filter(F.col("operacion").isin(*PROCEDURES, *BATCH_INSERTS))

    cast_exprs = defaultdict(list)
    null_checks = defaultdict(list)
    for target in WRITE_TARGETS:
        for field in target.fields:
            argument = target.arguments[field.name]
            if argument in TEXT_ARGUMENTS:
                value = _null_if_too_long(target, field)
                cast_exprs[argument, field.kind].append(
                    F.when(target.is_addressed, value)
                )
                null_checks[argument].append(
                    F.when(target.is_addressed, F.isnull(value))
                )

    bad_args = [
        F.when(F.isnotnull(a) & F.coalesce(*null_checks[a]), a) for a in TEXT_ARGUMENTS
    ]
    return (
        supported_df.select("seq", "operacion", *TEXT_ARGUMENTS)
        .distinct()
        .select(
            "seq",
            *(
                F.coalesce(*cast_exprs[key]).alias(name)
                for key, name in CONFORMED_COLUMNS.items()
            ),
            F.concat_ws(",", *bad_args).alias("bad_arguments"),
        )
    )


def _null_if_too_long(target: WriteTarget, field: Field) -> Column:
    value = target.value(field)
    return (
        F.when(F.length(value) <= field.max_length, value)
        if field.max_length
        else value
    )
