"""Tests for the CLI and option resolution."""

import pytest

from tallyweir import cli, schemas
from tallyweir.operators.tally import RESULT_SCHEMA
from tallyweir.options import resolve_options
from tallyweir.sources.files import read_files
from tests.compare import rows
from tests.tables import timestamp_at, build_input_rows, write_parquet_file


@pytest.fixture
def log(tmp_path):
    write_parquet_file(
        tmp_path / "log" / "0.parquet",
        schemas.INPUT_LOG,
        build_input_rows([("a", 3, timestamp_at(2))]),
    )
    return str(tmp_path / "log")


def test_option_precedence_is_flags_then_env_then_config_file(tmp_path):
    config_path = tmp_path / "app.toml"
    config_path.write_text(
        'app_id = "file"\ninput = "file"\noutput = "file"\ngap = "2m"\n'
        "[source_options]\nmaxFilesPerTrigger = 5\nparquet.strict = true\n"
    )
    environment = {"TALLYWEIR_APP_ID": "environment", "TALLYWEIR_INPUT": "environment"}
    option_names = ["app_id", "input", "output", "state", "gap_ms", "source_options"]
    assert resolve_options(
        option_names, {"app_id": "flag"}, environment, str(config_path)
    ) == {
        "app_id": "flag",
        "input": "environment",
        "output": "file",
        "gap_ms": 120_000,
        "source_options": {"maxFilesPerTrigger": "5", "parquet.strict": "true"},
    }


@pytest.mark.parametrize("command", [*cli.JOBS, "plan"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    flag = "--table" if command in ("show", "superseded") else "--output"
    assert flag in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("backfill --input x", "--output is required"),
        ("backfill --input x --output y --window-step 1m", "step must not exceed"),
        (
            "serve --app-id a --input x --output y --start-position middle",
            "start position",
        ),
    ],
)
def test_rejects_invalid_options(arguments, complaint, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())
    assert complaint in capsys.readouterr().err


def test_backfill_command_applies_window_options(spark, log, tmp_path):
    window_args = ["--window-size=1500", "--window-step=1500"]
    cli.main(["backfill", "--input", log, "--output", str(tmp_path), *window_args])
    counts_df = read_files(spark, f"{tmp_path}/counts", RESULT_SCHEMA)
    assert rows(counts_df, "window_start", "window_stop") == [
        ("1970-01-01T00:00:01.500Z", "1970-01-01T00:00:03Z")
    ]


def test_stream_command_catches_up_and_shows_results(
    spark, log, tmp_path, capsys, caplog
):
    command = [
        "stream-counts",
        "--app-id=Shown",
        f"--input={log}",
        f"--output={tmp_path}/out",
    ]
    cli.main([*command, "--start-position=earliest", "--catch-up", "--explain"])
    assert "StateStoreSave" in capsys.readouterr().out
    assert "batch 0 read 1 rows" in caplog.text
    for show_command in (
        [*command, "--show"],
        ["show", f"--table={tmp_path}/out/counts"],
    ):
        cli.main(show_command)
        assert "1970-01-01T00:00:20Z" in capsys.readouterr().out


def test_plan_command_prints_physical_plan(spark, small_data, capsys):
    cli.main(["plan", "tally_tumbling", f"--data={small_data}", "--explain"])
    assert "HashAggregate" in capsys.readouterr().out
