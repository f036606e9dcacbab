import shutil

import pytest

from tests.compare import rows
from tests.extracts import make_request
from wardlake.cli import COMMANDS, main
from wardlake.sources import Database, Extract
from wardlake.writes.requests import ASSIGN_SHIFT, INSERT_SHIFTS


def test_every_command_has_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command, "--help"])
        assert f"wardlake {command}" in capsys.readouterr().out


def test_passes_options_to_query_and_saves_result(spark, extract, out):
    folder = extract(
        persona=[(1, None, "Ana")],
        cita=[(1, 1, 1, "", "2020-01-01"), (2, 1, 1, "", "2020-03-01")],
    )
    main(
        [
            "upcoming_appointments",
            folder,
            "--now",
            "2020-02-01",
            "--save",
            out,
            "--format",
            "csv",
        ]
    )
    assert rows(spark.read.csv(out, header=True)) == [
        ("Ana", "2020-03-01T00:00:00.000")
    ]


def test_apply_log_changes_are_visible_in_sql(spark, extract, out, capsys):
    log = [
        make_request(
            1, INSERT_SHIFTS, texto="Madrugada", desde="02:00:00", hasta="08:00:00"
        ),
        make_request(2, ASSIGN_SHIFT, id_medico=7, id_catalogo=1),
    ]
    folder = extract(solicitud=log, personalmedico=[(7,)])
    with pytest.raises(FileNotFoundError):
        main(["apply_log", f"{folder}/solicitud.parquet", out])

    Database.over(Extract(spark, folder), out)
    main(["apply_log", f"{folder}/solicitud.parquet", out])
    main(["sql", out, "SELECT nombre FROM personalmedico JOIN turno USING (id_turno)"])
    assert "Madrugada" in capsys.readouterr().out


def test_change_feed_replicates_merges_and_deletes(spark, loaded, tmp_path):
    replica_dir = str(shutil.copytree(loaded.folder, tmp_path / "copy"))
    changes_dir = str(tmp_path / "changes")
    feed_dir = str(tmp_path / "feed")
    unit_df = spark.sql("SELECT 1 AS seq, -1 AS id_unidad, 'Anexo' AS nombre")
    unit_df.write.parquet(f"{changes_dir}/unidad.parquet")

    main(["merge_files", changes_dir, loaded.folder])
    main(["delete_where", loaded.folder, "unidad", "id_unidad > 0", "--cascade"])
    main(
        [
            "write_change_feed",
            f"{loaded.folder}@{loaded.version}",
            loaded.folder,
            feed_dir,
        ]
    )
    main(["apply_change_feed", feed_dir, replica_dir])
    assert rows(Database(spark, replica_dir)["unidad"]) == [(-1, "Anexo")]
    assert rows(Database(spark, replica_dir)["inventarioequipamiento"]) == []


def test_update_is_committed_and_dry_run_delete_is_not(spark, loaded, capsys):
    main(
        [
            "update_where",
            loaded.folder,
            "unidad",
            "nombre",
            "'Sala ' || id_unidad",
            "true",
        ]
    )
    main(["delete_where", loaded.folder, "unidad", "true", "--cascade", "--dry-run"])
    assert "cascaded" in capsys.readouterr().out
    expected = [(key, f"Sala {key}") for key, _ in rows(loaded["unidad"])]
    assert rows(Database(spark, loaded.folder)["unidad"]) == expected
