"""Helpers to write test rows as the Parquet files of an extract."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
DATE = pa.date32()
MONEY = pa.decimal128(10, 2)
TIMESTAMP = pa.timestamp("us")

CONTRACT_STRUCT = pa.struct(
    dict(id_contratacion=ID, fechainicio=DATE, salario=MONEY, fechafin=DATE)
)
INVENTORY_COUNT_STRUCT = pa.struct(dict(id_inventarioequipamiento=ID, cantidad=INT))


def _fields_of_type(type_: pa.DataType, names: str) -> dict:
    return dict.fromkeys(names.split(), type_)


FILE_SCHEMAS = {
    "catalogo": dict(
        id=ID,
        **_fields_of_type(TEXT, "tabla nombre horainicio horafin atc descripcion"),
        preciounitario=MONEY,
    ),
    "persona": dict(
        id_persona=ID,
        **_fields_of_type(TEXT, "ci nombre apellidopaterno apellidomaterno genero"),
    ),
    "personacontacto": dict(
        **_fields_of_type(ID, "id_personacontacto id_persona id_contacto"),
        **_fields_of_type(DATE, "fechainicio fechafin"),
        numero=TEXT,
        id_tipocontacto=ID,
    ),
    "personalmedico": dict(
        **_fields_of_type(ID, "id_personalmedico id_persona id_especialidad id_turno"),
        contrataciones=pa.list_(CONTRACT_STRUCT),
    ),
    "cita": dict(
        **_fields_of_type(ID, "id_cita id_persona id_medico"),
        estado=TEXT,
        fechahora=TIMESTAMP,
    ),
    "detallecita": dict(
        **_fields_of_type(ID, "id_detallecita id_cita"),
        motivo=TEXT,
        id_metodopago=ID,
        pago=MONEY,
        id_persona_historial=ID,
    ),
    "receta": dict(
        **_fields_of_type(ID, "id_receta id_detallecita id_medicamento"),
        cantidad=INT,
        dosis=TEXT,
    ),
    "inventario": dict(
        id=ID,
        tabla=TEXT,
        **_fields_of_type(ID, "id_unidad id_medicamento"),
        stock=INT,
        nombre=TEXT,
        recuentos=pa.list_(INVENTORY_COUNT_STRUCT),
    ),
    "habitacion": dict(id_habitacion=ID, numero=TEXT, disponible=pa.bool_()),
    "hospitalizacion": dict(
        **_fields_of_type(ID, "id_hospitalizacion id_paciente id_habitacion id_medico"),
        **_fields_of_type(DATE, "fechaingreso fechaalta"),
    ),
    "resultadoexamen": dict(
        **_fields_of_type(ID, "id_resultadoexamen id_persona id_tipoexamen"),
        resultado=TEXT,
    ),
    "solicitud": dict(
        seq=ID,
        emitida=TIMESTAMP,
        operacion=TEXT,
        **_fields_of_type(
            ID,
            "lote id_persona id_medico id_habitacion id_contacto id_cita id_catalogo",
        ),
        **_fields_of_type(TEXT, "texto desde hasta importe"),
    ),
    "solicitudalta": dict(seq=ID, emitida=TIMESTAMP, id_hospitalizacion=ID, fecha=TEXT),
}


def write_extract(extract_dir: Path, **files: list) -> str:
    """Write an extract and return its path.

    Rows are dicts or tuples in column order; missing values are null.
    """
    for name in FILE_SCHEMAS:
        append_part_file(extract_dir, name, files.pop(name, []))
    assert not files, f"unknown files: {list(files)}"
    return str(extract_dir)


def append_part_file(extract_dir: Path | str, name: str, rows: list) -> Path:
    """Atomically append rows to one of an extract's datasets as a new Parquet part file."""
    row_type = pa.struct(FILE_SCHEMAS[name])
    table = pa.Table.from_pylist(
        [_typed(row, row_type) for row in rows], pa.schema(FILE_SCHEMAS[name])
    )
    part_path = Path(extract_dir) / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    part_path.parent.mkdir(exist_ok=True)
    temp_path = part_path.with_name(f"_{part_path.name}")
    pq.write_table(table, temp_path)
    return temp_path.rename(part_path)


def make_request(
    seq: int, operation: str, emitida: str = "2025-07-02 09:30", **fields
) -> dict:
    return dict(seq=seq, emitida=emitida, operacion=operation, **fields)


def _typed(value, type_: pa.DataType):
    """Coerce a value to match ``type_``, so tests can pass dates, times and decimals as strings."""
    if value is None:
        return None
    if pa.types.is_struct(type_):
        fields = value if isinstance(value, dict) else dict(zip(type_.names, value))
        return {
            name: _typed(field_value, type_.field(name).type)
            for name, field_value in fields.items()
        }
    if pa.types.is_list(type_):
        return [_typed(element, type_.value_type) for element in value]
    if type_ == MONEY:
        return Decimal(value)
    if isinstance(value, str) and type_ in (DATE, TIMESTAMP):
        return (date if type_ == DATE else datetime).fromisoformat(value)
    return value
