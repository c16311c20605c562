"""Tests for the CLI and its settings file."""

from __future__ import annotations

from dataclasses import astuple
from pathlib import Path

import pytest

from landbase import cli
from landbase.config import DELIVERED_PARCEL_FIELDS, DELIVERED_SUBPARCEL_FIELDS
from landbase.plans.catalog import JOBS
from landbase.sources.csv_files import read_csv
from landbase.sources.publication import get_current_version_path
from tests.support import worked_example
from tests.support.compare import rows
from tests.support.exports import export_layer

PROJECT_ROOT = Path(__file__).parents[1]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Prevent the CLI from reconfiguring the shared Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_example_settings_publish_an_exported_registry(spark, tmp_path):
    exported_names = astuple(DELIVERED_PARCEL_FIELDS) + astuple(
        DELIVERED_SUBPARCEL_FIELDS
    )
    column_mapping = {name.lower(): name for name in exported_names}
    export_layer(
        tmp_path / "parcels_layer.geojsonl", worked_example.PARCELS, column_mapping
    )
    export_layer(
        tmp_path / "subparcels_layer.csv", worked_example.SUBPARCELS, column_mapping
    )
    example_settings = (PROJECT_ROOT / "examples/exported_registry.toml").read_text()
    (tmp_path / "zone.toml").write_text(
        example_settings.replace("epsg = 3763", "epsg = 4326")
    )

    options = [
        "--settings",
        str(tmp_path / "zone.toml"),
        "--output-dir",
        str(tmp_path / "out"),
    ]
    assert cli.main(["baseline_full_run", str(tmp_path), *options]) == 0
    assert (
        rows(read_csv(spark, get_current_version_path(spark, str(tmp_path / "out"))))
        == worked_example.EXPECTED_BASELINE
    )


def test_job_parameters_are_accepted_as_cli_options(spark, awkward_zone, tmp_path):
    assert (
        cli.main(
            [
                "largest_holdings",
                awkward_zone,
                "--top",
                "2",
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "results/largest_holdings"))
    assert rows(result_df.select("size_rank").distinct()) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("settings", "status", "message"),
    [
        ("[registry]\nparcel_layer = 'plots'", 1, "No layer 'plots'"),
        (
            "[registry.parcel_fields]\nparish = 'P'\narea_ha = 'A'",
            1,
            "parcels lacks A, P",
        ),
        ("[registry]\nparcel_leyer = 'plots'", 2, "unknown settings ['parcel_leyer']"),
        ("registry = 'plots'", 2, "registry must be a section"),
        ("priority = ['census']", 2, "census"),
    ],
)
def test_invalid_settings_exit_with_error_message(
    worked_zone, tmp_path, caplog, settings, status, message
):
    (tmp_path / "zone.toml").write_text(settings)
    assert (
        cli.main(
            ["holding_baseline", worked_zone, "--settings", str(tmp_path / "zone.toml")]
        )
        == status
    )
    assert message in caplog.text


def test_readme_lists_every_job():
    readme = (PROJECT_ROOT / "README.md").read_text(encoding="utf-8")
    assert [job for job in JOBS if f"`{job}`" not in readme] == []


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
