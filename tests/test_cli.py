"""End-to-end CLI tests covering the warehouse lifecycle."""

import pytest

from jamhouse.catalog import get_jobs
from jamhouse.cli import main
from jamhouse.plans.maintenance.ranges import find_uncompacted_ranges
from jamhouse.plans.reporting.exports import read_export
from jamhouse.streaming.live import segment_states
from tests import builders
from tests.support import values


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_jobs())
    assert all(description.endswith(".") for description in descriptions.values())


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "."])


def test_load_maintain_and_query_warehouse(
    spark, awkward, awkward_dir, warehouse, tmp_path, capsys
):
    def run_cli(*args: str) -> str:
        assert main([*args, "--warehouse", warehouse.root]) == 0
        return capsys.readouterr().out

    run_cli("daily-load", "--data", awkward_dir)
    expected_count = warehouse.facts.read().count() + 1
    csv_path = tmp_path / "mesures.csv"
    csv_path.write_text(f"{builders.HEADER_LINE}\n{builders.make_measure_line()}\n")
    assert "mesures.csv" in run_cli(
        "load-files", "--files", str(csv_path), "--batch-id", "by hand"
    )
    run_cli("load-files")
    run_cli("merge-places", "--data", awkward_dir)
    run_cli("compact", "--today", "2026-01-01")
    assert not find_uncompacted_ranges(warehouse.facts)

    run_cli("refresh-marts")
    assert f"|{expected_count}" in run_cli(
        "sql", "SELECT sum(nb_mesures) FROM vm_profil_semaine"
    )
    assert "false" not in run_cli("build-models")
    assert f'"total_mesures":{expected_count},' in run_cli("request", "stats_globales")
    run_cli("repair", "facts")
    run_cli("restate-weather", "--data", awkward_dir)
    run_cli("export-dashboard")
    assert values(read_export(warehouse, "stats_globales"), "total_mesures") == [
        expected_count
    ]

    awkward.readings.write.parquet(str(tmp_path / "landing"))
    run_cli("follow", "live", "--landing", str(tmp_path / "landing"))
    assert not segment_states(warehouse).isEmpty()

    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "run",
                "global_kpis",
                "--data",
                warehouse.root,
                "--output",
                output_dir,
                "--format",
                "json",
            ]
        )
        == 0
    )
    assert values(spark.read.json(output_dir), "total_mesures") == [expected_count]

    assert "by hand" in run_cli(
        "facts",
        "--start",
        "2024-03-04 08:00",
        "--end",
        "2024-03-04 08:05",
        "--level",
        "B",
    )
    assert run_cli("roll-back", "by hand") == "Rewrote 1 ranges.\n"
    assert f"|{expected_count - 1}" in run_cli(
        "sql", "SELECT sum(nb_mesures) FROM vm_profil_semaine"
    )
    assert "exports/quartiers: " in run_cli("space") and not run_cli("space", "--paths")
    assert f"{warehouse.facts.path}/write=" in run_cli(
        "space", "--paths", "--retention-hours", "0"
    )
