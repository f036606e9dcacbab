"""Tests for CSV and JSON Lines export and import. The malformed records are synthetic."""

import csv
import gzip
import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.compare import sort_rows, rows
from tests.crashes import crash
from tests.plain_database import take_snapshot
from wardlake.operators import ordered
from wardlake.operators.frames import create_local_df
from wardlake.plans.text_exchange import TextTables, export_tables, load_text_files
from wardlake.schema import TABLES
from wardlake.session import session_settings
from wardlake.sources import Database
from wardlake.sources.text_files import format_temporal_columns, write_records

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
}


def make_edge_case_drugs():
    rng = random.Random(1)
    tokens = [*'"",, \n\n\r\\\t\0#é😀﻿￿ ', "é", "\r\n", "null", "\n1,a,b,c,2.00\n"]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randrange(6)))] * 5]
        )

    return [
        (
            2**60 + n,
            random_text(),
            random_text(),
            random_text(),
            Decimal(10**10 - 1 - n) / 100,
        )
        for n in range(1500)
    ]


def read(spark, folder, name, file_format):
    return TextTables(spark, folder, file_format).records(name)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_arbitrary_text_round_trips_across_input_splits(spark, out, file_format):
    table = TABLES["medicamento"]
    drugs = make_edge_case_drugs()
    formatted_df = format_temporal_columns(
        create_local_df(spark, drugs, table.ddl), table
    )
    write_records(
        formatted_df.repartition(2), f"{out}/medicamento.{file_format}", file_format
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert (
            spark.read.text(f"{out}/medicamento.{file_format}").rdd.getNumPartitions()
            > 20
        )
        assert rows(TextTables(spark, out, file_format)["medicamento"]) == drugs

    stdlib_rows = []
    for part in Path(out).glob("*/part-*"):
        with part.open(newline="\n", encoding="utf-8") as lines:
            stdlib_rows += (
                csv.DictReader(lines)
                if file_format == "csv"
                else map(json.loads, lines)
            )
    names = sorted(
        (int(row["id_medicamento"]), row["nombre"] or "") for row in stdlib_rows
    )
    assert names == [(drug[0], drug[2] or "") for drug in drugs]


def test_malformed_csv_records_do_not_affect_adjacent_records(spark, tmp_path):
    valid = {
        '1,7,"two\r\nlines",x': (1, "two\r\nlines"),
        '2,7,"\n3,7,inside,x\n",x': (2, "\n3,7,inside,x\n"),
        '4,7,"",x': (4, ""),
        "5,7,,x": (5, None),
        '6,7,"a, ""b""",x': (6, 'a, "b"'),
    }
    malformed = [
        "10",
        '11,7,"cut inside its quotes',
        "12,7,a,x,more",
        '13,7,st"ray,x',
        '14,7,"cut',
    ]
    records = [record for pair in zip(malformed, valid) for record in pair]
    header = '﻿ID_Equipamiento,id_unidad,"Nombre",remark'
    content = (
        "\r\n".join([header, *records, "", "15,seven,a,x", "16,7,"]).encode()
        + b"\xff,x"
    )
    (tmp_path / "equipamiento.csv.gz").write_bytes(gzip.compress(content))

    parsed_df = read(spark, tmp_path, "equipamiento", "csv")
    assert rows(
        parsed_df.filter("damage IS NULL"), "id_equipamiento", "nombre"
    ) == list(valid.values())
    assert rows(
        parsed_df.filter("damage IS NOT NULL"), "record", "id_equipamiento", "damage"
    ) == [
        *((record, None, "malformed record") for record in malformed),
        ("15,seven,a,x", 15, "malformed id_unidad"),
        ("16,7,�,x", None, "malformed record"),
    ]


def test_records_between_unclosed_and_stray_quotes_are_preserved(spark, tmp_path):
    malformed = ['1,A,"cut', '4,D,12",tube,4.00']
    valid = ['2,B,"a, b",x,2.00', "3,C,plain,x,3.00"]
    multiline_record = '5,E,"one\ntwo","three\n""four""\nfive",5.00'
    header = ",".join(TABLES["medicamento"].columns)
    text = "\n".join([header, malformed[0], *valid, malformed[1], multiline_record])
    (tmp_path / "medicamento.csv").write_text(text)

    parsed_df = read(spark, tmp_path, "medicamento", "csv")
    assert rows(parsed_df.filter("damage IS NOT NULL"), "record") == [
        (record,) for record in malformed
    ]
    assert rows(
        parsed_df.filter("damage IS NULL"), "id_medicamento", "nombre", "descripcion"
    ) == [
        (2, "a, b", "x"),
        (3, "plain", "x"),
        (5, "one\ntwo", 'three\n"four"\nfive'),
    ]


def test_multiline_records_in_single_file_are_reassembled_in_multiple_slices(
    spark, out, as_if_large
):
    table = TABLES["medicamento"]
    drugs = make_edge_case_drugs()
    formatted_df = format_temporal_columns(
        create_local_df(spark, drugs, table.ddl), table
    )
    write_records(formatted_df.repartition(1), f"{out}/medicamento.csv", "csv")
    with patch.object(
        ordered, "_with_carries", wraps=ordered._with_carries
    ) as carries_spy:
        assert rows(TextTables(spark, out, "csv")["medicamento"]) == drugs
    assert carries_spy.called
    for (sliced_df, _), _ in carries_spy.call_args_list:
        sizes = [size for _, size in sliced_df.groupBy("_slice").count().collect()]
        assert max(sizes) < sum(sizes) / 2


def test_malformed_json_records_do_not_affect_adjacent_records(spark, tmp_path):
    malformed = [
        '[{"id_cita":3}]',
        "null",
        '{"id_cita":4',
        '{"id_cita":5}{"id_cita":6}',
    ]
    valid = '{"fechahora": "2025-03-09 02:30:00", "id_cita": "1", "estado": "", "more": [1]}\r'
    invalid_timestamp = '{"id_cita":2,"fechahora":"soon"}'
    (tmp_path / "cita.jsonl").write_text(
        "\n".join([*malformed, valid, " ", invalid_timestamp])
    )
    parsed_df = read(spark, tmp_path, "cita", "json")
    assert rows(parsed_df, "id_cita", "estado", "fechahora", "damage", "record") == [
        *((None, None, None, "malformed record", record) for record in malformed),
        (1, "", datetime(2025, 3, 9, 2, 30), None, None),
        (2, None, None, "malformed fechahora", invalid_timestamp),
    ]


def test_load_fails_on_missing_files_unknown_format_or_invalid_headers(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_text_files(spark, tmp_path)
    with pytest.raises(ValueError, match="format must be"):
        load_text_files(spark, tmp_path, "xml")
    (table_dir := tmp_path / "unidad.csv").mkdir()
    (table_dir / "a.csv").write_text("1,Farmacia\n")
    with pytest.raises(ValueError, match="does not name id_unidad"):
        read(spark, tmp_path, "unidad", "csv")
    (table_dir / "b.csv").write_text("id_unidad,nombre\n")
    with pytest.raises(ValueError, match="different headers"):
        read(spark, tmp_path, "unidad", "csv")


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_database_round_trips_through_export_and_load(
    spark, small_dir, loaded, out, file_format
):
    export_dir = f"{out}/files"
    db_path = f"{out}/database"
    assert export_tables(spark, small_dir, export_dir, file_format).count() == 22
    truncated_lines = {
        "csv": ["id_unidad,nombre", "7", "8"],
        "json": ['{"id_unidad":7', "{"],
    }[file_format]
    Path(f"{export_dir}/unidad.{file_format}/late").write_text(
        "\n".join(truncated_lines)
    )
    with crash(lambda tables: "cita" in tables):
        load_text_files(spark, export_dir, file_format, db_path)
    counts = {
        row[0]: row
        for row in load_text_files(spark, export_dir, file_format, db_path).collect()
    }

    expected = take_snapshot(loaded)
    db = Database(spark, db_path)
    for appointment in expected["cita"].values():
        appointment["fechahora"] = appointment["fechahora"].replace(microsecond=0)
    assert take_snapshot(db) == expected
    quarantined_df = db.read("unidad_rejected").filter("reason = 'malformed record'")
    assert rows(quarantined_df, "record") == sort_rows(
        [record] for record in truncated_lines[-2:]
    )
    units = expected["unidad"].values()
    num_rejected = loaded.read("unidad_rejected").count() + 2
    text_length = sum(len(unit["nombre"]) for unit in units)
    assert counts["unidad"][1:] == (
        len(units) + num_rejected,
        len(units),
        num_rejected,
        2,
        text_length,
    )

    export_tables(spark, small_dir, export_dir, file_format)
    assert Path(f"{export_dir}/unidad.{file_format}/late").exists()
    with pytest.raises(ValueError, match="does not come from"):
        export_tables(spark, loaded, export_dir, file_format)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_arbitrary_text_round_trips_through_small_gzip_files(spark, out, file_format):
    table = TABLES["medicamento"]
    drugs = make_edge_case_drugs()
    formatted_df = format_temporal_columns(
        create_local_df(spark, drugs, table.ddl), table
    ).repartition(1)
    with patch.dict("wardlake.sources.text_files.GZIP_OPTIONS", maxRecordsPerFile=500):
        write_records(
            formatted_df, f"{out}/medicamento.{file_format}", file_format, gzip=True
        )
    assert len(list(Path(out).glob("*/part-*.gz"))) == 3
    assert rows(TextTables(spark, out, file_format)["medicamento"]) == drugs
