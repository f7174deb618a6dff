"""Tests for settings files and the command-line interface."""

import json
from pathlib import Path

import pytest

from barloom import cli, load_settings
from barloom.settings import DEFAULT_SETTINGS


def test_example_settings_match_defaults():
    assert (
        load_settings(Path(__file__).parent.parent / "settings.example.toml")
        == DEFAULT_SETTINGS
    )


@pytest.mark.parametrize(
    "sections",
    [
        {"features": {"rsi_windw": 7}},
        {"features": {"average_windows": [0]}},
        {"features": {"tickers": "ZYQORV"}},
        {"training": {"test_share": 0.9}},
    ],
)
def test_rejects_unknown_or_invalid_settings(sections):
    with pytest.raises(ValueError):
        DEFAULT_SETTINGS.updated(**sections)


def test_job_runs_with_settings_file(spark, tiny_dir, tmp_path):
    (tmp_path / "settings.toml").write_text(
        "[features]\nmomentum_windows = [3]\ntickers = ['ZYQORV']"
    )
    path_args = ["--data", tiny_dir, "--output", str(tmp_path)]
    cli.main(
        ["build_feature_table", *path_args, "--settings", f"{tmp_path}/settings.toml"]
    )
    assert (
        "momentum_3d"
        in json.loads((tmp_path / "feature_report.json").read_text())["features"]
    )
    assert spark.read.parquet(f"{tmp_path}/features").select(
        "symbol"
    ).distinct().collect() == [("ZYQORV",)]


def test_report_is_saved_under_job_name(spark, tiny_dir, tmp_path):
    cli.main(["classification_metrics", "--data", tiny_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/results/classification_metrics").count() == 5


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []
