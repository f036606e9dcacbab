"""Test the load pipelines, the report suite and queries against a loaded database."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, rows
from tests.crashes import crash
from tests.extracts import append_part_file, make_request
from wardlake import analytics, metrics, plans, quality, reports
from wardlake.schema import TABLES, rejected_table_name
from wardlake.sources import Database, Extract, TableStore
from wardlake.sources.folder import Folder
from wardlake.writes import requests
from wardlake.writes.discharges import DISCHARGE_OUTCOMES_TABLE

LOOKUP_TABLES = ["especialidad", "metodopago", "tipoexamen", "tipocontacto", "unidad"]

# Synthetic hospital data that satisfies every constraint.
CLEAN_DATA = dict(
    catalogo=[
        *((1, name, "Uno") for name in LOOKUP_TABLES),
        (1, "turno", "Noche", " 22:00:00 ", "06:00:00"),
        (1, "medicamento", "Jarabe", None, None, "A1", "Para la tos", "2.50"),
    ],
    persona=[
        (1, "11", "Ana", "Soto"),
        (2, None, "Luis", "Paz"),
        (3, None, "Eva", "Paz"),
    ],
    personacontacto=[
        (1, 1, 5, "2025-01-01", None, "+999 1", 1),
        (2, 2, None, "2025-01-01"),
    ],
    personalmedico=[(7, 2, 1, 1, [(1, "2025-01-01", "100", None), None]), (8, 3, 1, 1)],
    cita=[
        (1, 1, 7, "Completada", "2025-06-01 10:00"),
        (2, 1, 8, "Programada", "2025-08-01 23:00"),
    ],
    detallecita=[(1, 1, "Tos", 1, "10", 1), (2, 1, "Control", 1, "5")],
    receta=[(1, 1, 1, 2, "1 al día")] * 2,
    inventario=[
        (1, "almacen", 1, 1, 9),
        (2, "equipamiento", 1, None, None, "Camilla", [(1, 3)]),
    ],
    habitacion=[(1, "A1", False)],
    hospitalizacion=[(1, 1, 1, 7, "2025-06-01")],
    resultadoexamen=[(1, 1, 1, "Hierro: 7")],
)


def list_table_files(store: TableStore, table: str) -> list[str]:
    return store.read(table).inputFiles()


@pytest.fixture(scope="module")
def quarantined(spark, messy_dir, tmp_path_factory) -> Database:
    """Load the messy extract with quarantine, crashing midway and then resuming."""
    folder = str(tmp_path_factory.mktemp("database"))
    with crash(lambda tables: "cita" in tables):
        plans.load_tables_with_quarantine(spark, messy_dir, folder)
    partial_db = Database(spark, folder)
    assert (
        partial_db.has("persona")
        and not partial_db.has("cita")
        and not partial_db.has("receta")
    )
    plans.load_tables_with_quarantine(spark, messy_dir, folder)
    assert list_table_files(Database(spark, folder), "persona") == list_table_files(
        partial_db, "persona"
    )
    return Database(spark, folder)


@pytest.mark.parametrize(
    "check", [name for name in quality.__all__ if name.startswith("check_")]
)
def test_quarantine_load_passes_all_quality_checks(spark, quarantined, check):
    assert rows(getattr(quality, check)(spark, quarantined.folder)) == []


def test_quarantine_load_neither_drops_nor_duplicates_rows(
    spark, quarantined, messy_dir
):
    raw = Extract(spark, messy_dir)
    for name, table in TABLES.items():
        rejected_df = quarantined.read(rejected_table_name(name))
        combined_df = quarantined[name].unionByName(
            rejected_df.filter("reason <> ''").drop("reason")
        )
        assert rows(combined_df, table.key) == rows(
            raw[name].distinct(), table.key
        ), name
        assert quarantined[name].dtypes == raw[name].dtypes


def test_load_rejects_folder_populated_by_another_load(spark, quarantined, messy_dir):
    with pytest.raises(ValueError, match="holds a database"):
        plans.load_tables(spark, messy_dir, quarantined.folder)


def test_invalid_row_blocks_child_tables_until_fixed(spark, extract, out):
    folder = extract(**CLEAN_DATA)
    invalid_file = append_part_file(
        folder, "cita", [(3, 4, 7, "Anulada", "2025-05-01 08:00")]
    )
    not_loaded_df = plans.load_tables(spark, folder, out).filter("status <> 'loaded'")
    assert rows(not_loaded_df, "table_name", "status", "rows_written") == [
        ("cita", "failed", 0),
        ("detallecita", "blocked", 0),
        ("historialpersona", "blocked", 0),
        ("receta", "blocked", 0),
    ]
    initial_db = Database(spark, out)
    assert rows(initial_db.read("cita_rejected"), "id_cita", "reason") == [
        (3, "unknown id_persona")
    ]
    assert rows(initial_db["turno"], "horainicio") == [("22:00:00",)]

    # persona is already loaded, so a late-arriving row must not make the appointment valid.
    append_part_file(folder, "persona", [(4, None, "Sol", "Rey")])
    plans.load_tables(spark, folder, out)
    assert rows(quality.check_foreign_keys(spark, out)) == []

    invalid_file.unlink()
    assert rows(plans.load_tables(spark, folder, out), "status") == [("loaded",)] * 22
    assert list_table_files(Database(spark, out), "habitacion") == list_table_files(
        initial_db, "habitacion"
    )
    assert rows(quality.check_foreign_keys(spark, out)) == []


def test_query_results_match_between_database_and_extract(spark, extract, out):
    folder = extract(**CLEAN_DATA)
    plans.load_tables(spark, folder, out)
    queries = [getattr(reports, name) for name in reports.__all__]
    queries += [
        metrics.doctor_is_employed,
        analytics.patient_history,
        analytics.monthly_payroll,
    ]
    queries += [analytics.appointment_reminders, analytics.appointments_off_duty]
    for query in queries:
        assert_same_rows(rows(query(spark, out)), rows(query(spark, folder)))


def test_report_suite_resumes_after_crash_and_overwrites_parquet_output(
    spark, extract, out
):
    folder = extract(**CLEAN_DATA)
    original_move = Folder.move

    def run_suite(**options) -> dict:
        counts = dict(rows(plans.run_report_suite(spark, folder, out, **options)))
        assert counts == {
            name: pq.read_table(f"{out}/{name}").num_rows for name in counts
        }
        return counts

    def fail_during_swap(self, name, new_name):
        if new_name == "stays_per_room":
            raise OSError("simulated crash")
        original_move(self, name, new_name)

    counts = run_suite()
    assert len(counts) == 17 and counts["upcoming_appointments"] == 1
    with patch.object(Folder, "move", fail_during_swap), pytest.raises(OSError):
        run_suite(now=datetime(2025, 9, 1))
    completed_files = spark.read.parquet(f"{out}/appointment_charges").inputFiles()
    assert not Path(out, "stays_per_room").exists()

    assert run_suite() == {**counts, "upcoming_appointments": 0}
    assert (
        spark.read.parquet(f"{out}/appointment_charges").inputFiles() == completed_files
    )
    assert spark.read.parquet(f"{out}/well_equipped_units").columns == [
        "unidad",
        "totalequipos",
    ]


def test_rebuild_chains_stages_and_resumes_after_crash(spark, extract, out):
    admission = dict(id_habitacion=1, id_medico=7, desde="2025-07-01")
    charge = dict(id_catalogo=1, texto="", importe="2.5")
    folder = extract(
        **CLEAN_DATA,
        solicitud=[
            make_request(1, requests.ADMIT, id_persona=4, **admission),
            make_request(2, requests.ADMIT, id_persona=2, **admission),
            make_request(3, requests.INSERT_CHARGES, lote=1, id_cita=1, **charge),
            make_request(4, requests.INSERT_CHARGES, lote=2, id_cita=3, **charge),
        ],
        solicitudalta=[
            (seq, None, stay_id, "2025-07-02")
            for seq, stay_id in enumerate([1, 40, 41])
        ],
    )
    # A person with a null name is quarantined, which cascades to their appointment and stay.
    append_part_file(folder, "persona", [(4,)])
    append_part_file(folder, "cita", [(3, 4, 7, "Anulada", "2025-05-01 08:00")])
    append_part_file(folder, "hospitalizacion", [(40, 4, 1, 7, "2025-06-01")])

    def run_rebuild() -> dict:
        summary_df = plans.rebuild_and_report(
            spark, folder, f"{out}/tables", f"{out}/reports"
        )
        return {name: stats for _, name, *stats in rows(summary_df)}

    with crash(lambda tables: DISCHARGE_OUTCOMES_TABLE in tables):
        run_rebuild()
    partial_db = Database(spark, f"{out}/tables")
    summary = run_rebuild()
    assert len(summary) == 22 + 17
    assert summary["persona"] == [3, 3] and summary["hospitalizacion"] == [2, 41]
    assert summary["revenue_by_payment_method"] == [1, 17.5]
    assert summary["stays_per_room"] == [1, 2] and summary["occupied_rooms"] == [
        0,
        None,
    ]
    assert run_rebuild() == summary
    assert Database(spark, partial_db.folder).version == partial_db.version + 1
