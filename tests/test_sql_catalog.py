"""SQL objects are registered once and refreshed on commit. All test data is synthetic."""

from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import pytest

from tests.compare import rows
from tests.crashes import crash
from tests.plain_database import take_snapshot
from wardlake.analytics.laboratory import register_measurements_udtf
from wardlake.plans import sql_reads_after_writes
from wardlake.sources import Database
from wardlake.sql_catalog import register_hospital
from wardlake.writes.deletes import delete_rows
from wardlake.writes.merges import merge_rows

UNIT_STATS_SQL = """SELECT
    (SELECT count(*) FROM unidad WHERE id_unidad = -1),
    (SELECT sum(cantidad) FROM VistaEquiposUnidad WHERE unidad = 'Anexo nuevo'),
    CantidadMedicamentosUnidad(-1)"""


def insert_unit(spark, folder):
    db = Database(spark, folder)
    values = {
        "unidad": "'Anexo nuevo' AS nombre",
        "almacen": f"-1 AS id_unidad, {db['medicamento'].first()[0]} AS id_medicamento, 9 AS stock",
        "equipamiento": "-1 AS id_unidad, 'Camilla' AS nombre",
        "inventarioequipamiento": "-1 AS id_equipamiento, 4 AS cantidad",
    }
    merge_rows(
        db,
        {
            t: spark.sql(f"SELECT 1 AS seq, -1 AS id_{t}, {v}")
            for t, v in values.items()
        },
    )


def test_sql_objects_reflect_only_committed_writes(spark, loaded):
    register_hospital(spark, loaded.folder)
    pre_write_df = spark.sql(UNIT_STATS_SQL)
    with crash():
        insert_unit(spark, loaded.folder)
    assert rows(spark.sql(UNIT_STATS_SQL)) == [(0, None, 0)]
    insert_unit(spark, loaded.folder)
    assert rows(spark.sql(UNIT_STATS_SQL)) == [(1, 4, 9)]
    assert rows(pre_write_df) == [(0, None, 0)]
    delete_rows(
        Database(spark, loaded.folder), "unidad", "id_unidad = -1", cascade=True
    )
    assert rows(spark.sql(UNIT_STATS_SQL)) == [(0, None, 0)]


def test_catalog_picks_up_external_writes_unless_version_is_pinned(spark, loaded):
    initial_count = loaded["resultadoexamen"].count()
    initial_version = loaded.version
    catalog = register_hospital(spark, loaded.folder)
    with patch.dict("wardlake.sources.store._watchers", clear=True):
        delete_rows(loaded, "resultadoexamen", "true")
    assert spark.table("resultadoexamen").count() == initial_count
    assert (
        catalog.sql("SELECT * FROM IDENTIFIER(:name)", name="resultadoexamen").count()
        == 0
    )

    register_hospital(spark, f"{loaded.folder}@{initial_version}")
    delete_rows(loaded, "receta", "true")
    assert spark.table("resultadoexamen").count() == initial_count
    assert spark.table("VistaRecetasDetalladas").count() > 0


def expected_reads(tables):
    """Compute expected counts and totals in Python. In a loaded database every join key matches."""

    def group_values(name, key_fn, value_fn):
        groups = {}
        for row in tables[name].values():
            groups.setdefault(key_fn(row), []).append(value_fn(row))
        return groups.values()

    def is_active(contract):
        return str(contract["fechafin"] or "9999") >= "2025-07-01"

    visits = tables["cita"]
    charges = tables["detallecita"]
    payments = group_values(
        "detallecita", lambda r: visits[r["id_cita"]]["id_persona"], lambda r: r["pago"]
    )
    open_stays = group_values(
        "hospitalizacion", lambda r: r["id_paciente"], lambda r: r["fechaalta"] is None
    )
    completed = group_values(
        "cita", lambda r: r["id_medico"], lambda r: r["estado"] == "Completada"
    )
    prescriptions = group_values(
        "receta", lambda r: charges[r["id_detallecita"]]["id_cita"], lambda r: 1
    )
    stock_by_unit = group_values(
        "almacen", lambda r: r["id_unidad"], lambda r: r["stock"]
    )
    stock_by_drug = group_values(
        "almacen", lambda r: r["id_medicamento"], lambda r: r["stock"]
    )
    function_results = {
        "TotalPagadoPersona": map(sum, payments),
        "TotalPagadoPaciente": map(sum, payments),
        "PromedioPagoPaciente": (sum(amounts) / len(amounts) for amounts in payments),
        "EstaHospitalizado": map(any, open_stays),
        "EstaContratado": map(
            any,
            group_values("contratacion", lambda r: r["id_personalmedico"], is_active),
        ),
        "CitasCompletadasMedico": map(sum, completed),
        "NumeroRecetasCita": map(sum, prescriptions),
        "CantidadMedicamentosUnidad": map(sum, stock_by_unit),
        "StockTotalPorMedicamento": map(sum, stock_by_drug),
    }
    links = [
        (row["id_persona"], row["id_contacto"])
        for row in tables["personacontacto"].values()
    ]
    view_rows = {
        "VistaResumenCitas": visits,
        "VistaRecetasDetalladas": tables["receta"],
        "VistaEquiposUnidad": tables["inventarioequipamiento"],
        "VistaContactosPersona": [link for link in links if None not in link],
    }
    reads = {
        name: (len(records), None) for name, records in (tables | view_rows).items()
    }
    for name, results in function_results.items():
        results = [float(result) for result in results if result]
        reads[name] = (len(results), pytest.approx(sum(results), rel=1e-12))
    return reads


def test_sql_objects_match_stored_tables_at_each_stage(spark, small_dir, loaded):
    before = take_snapshot(loaded)
    stages = [{} for _ in range(4)]
    for stage, name, *stats in sql_reads_after_writes(
        spark, small_dir, loaded.folder
    ).collect():
        stages[stage][name] = tuple(stats)
    assert stages[0] == expected_reads(before)
    assert stages[3] == expected_reads(take_snapshot(Database(spark, loaded.folder)))
    changed = [
        {name for name in old if old[name] != new[name]}
        for old, new in pairwise(stages)
    ]
    assert {"hospitalizacion", "VistaContactosPersona", "EstaHospitalizado"} <= changed[
        0
    ] - changed[1]
    assert {"cita", "VistaResumenCitas", "TotalPagadoPersona"} <= changed[1] - changed[
        0
    ]
    assert changed[2] <= {"EstaHospitalizado"}


def test_sql_object_is_recomputed_only_after_write_to_its_tables(
    spark, small_dir, loaded
):
    df_class = type(spark.range(0))
    compute_counts = Counter()
    original_collect = df_class.collect

    def counting_collect(df):
        result = original_collect(df)
        compute_counts.update(row[0] for row in result if len(row) == 3)
        return result

    with patch.object(df_class, "collect", counting_collect):
        reads_df = sql_reads_after_writes(spark, small_dir, loaded.folder)
    assert reads_df.count() == 140
    expected = {
        1: ["receta", "VistaEquiposUnidad", "StockTotalPorMedicamento"],
        2: [
            "cita",
            "VistaRecetasDetalladas",
            "TotalPagadoPersona",
            "NumeroRecetasCita",
        ],
        3: ["hospitalizacion", "VistaResumenCitas", "EstaHospitalizado"],
    }
    for count, names in expected.items():
        assert {name: compute_counts[name] for name in names} == dict.fromkeys(
            names, count
        )


def test_empty_tables_are_read_at_every_stage(spark, empty_dir, out):
    reads = rows(sql_reads_after_writes(spark, empty_dir, out))
    assert len({(stage, name) for stage, name, _, _ in reads}) == 140
    assert Counter(row[2:] for row in reads) == {(0, None): 4 * 26, (0, 0): 4 * 9}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Valor: no medible; toma 2: 14,5 u/L", [(1, "toma 2", 14.5, "u/L")]),
        (" pH :-7.40\nÁcido:3%;", [(1, "pH", -7.4, None), (2, "Ácido", 3, "%")]),
        ("A: 1,5 mg B: 2.", [(1, "A", 1.5, "mg"), (2, "5 mg B", 2, ".")]),
        (": 08:30", [(1, None, 8, None), (2, "08", 30, None)]),
        pytest.param("x" * 500_000 + ", y: 1", [(1, "y", 1, None)], id="very long"),
        ("X: <0.5", []),
        ("", []),
        (None, []),
    ],
)
def test_measurements_udtf_parses_text(spark, text, expected):
    register_measurements_udtf(spark)
    assert (
        rows(spark.sql("SELECT * FROM MedicionesExamen(:text)", {"text": text}))
        == expected
    )
