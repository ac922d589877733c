"""End-to-end tests that run the CLI commands in sequence, as a user would."""

from __future__ import annotations

import math
import os
from datetime import date, timedelta

import pytest

from marketflow.cli import LIVE_JOBS, main
from marketflow.jobs.nightly import NightlyTrading
from marketflow.models.lstm import LstmForecaster
from marketflow.models.qnetwork import QNetwork
from marketflow.models.store import ModelStore
from marketflow.plans import live_sql
from tests.helpers import assert_same_rows, collect_sorted_rows, fetch_sql_rows, make_df

SMALL_MODEL_ARGS = ["--window", "5", "--units", "4", "--epochs", "2"]


def test_trains_forecaster_and_policy_on_sine_wave(spark, tmp_path):
    prepared_dir, models_dir, reports_dir = (
        str(tmp_path / name) for name in ("prepared", "models", "reports")
    )
    main(["synthesize", "sine", prepared_dir])
    main(["forecast", prepared_dir, models_dir, reports_dir, *SMALL_MODEL_ARGS])
    main(["trade", prepared_dir, models_dir, reports_dir, "--episodes", "3"])

    expected_counts = {
        "losses": 3,
        "scores": 2,
        "trend_preview": 10,
        "curves": 2 * 145,
        "forecasts": 2 * 145,
        "profit_curve": 3,
    }
    assert {
        name: spark.read.parquet(f"{reports_dir}/{name}").count()
        for name in expected_counts
    } == expected_counts
    assert ModelStore(spark, models_dir).load().policy("online").window_len == 5


@pytest.fixture
def landing(tmp_path):
    lines = [
        f"ABC,{date(2024, 1, 1) + timedelta(days=day)},{20 + math.sin(day):.2f}"
        for day in range(120)
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "prices.csv").write_text(
        "\n".join(["Symbol,Date,Close", *lines])
    )
    return str(tmp_path / "landing")


def test_forecasts_single_series_without_key(spark, landing, tmp_path):
    main(["prepare", landing, f"{tmp_path}/prepared", "--fit-on", "train"])
    main(
        [
            "forecast",
            f"{tmp_path}/prepared",
            f"{tmp_path}/models",
            f"{tmp_path}/reports",
            *SMALL_MODEL_ARGS,
        ]
    )
    scores = spark.read.parquet(f"{tmp_path}/reports/scores")
    assert collect_sorted_rows(scores, "split", "n_windows") == [
        ("test", 13),
        ("validation", 13),
    ]


def test_incremental_runs_with_correction_and_crash_match_full_run(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    def write_landing_file(name, mtime, days, base_price):
        lines = [
            f"ABC,{date(2024, 1, day)},{base_price + 9 * math.sin(day):.2f}"
            for day in days
        ]
        (tmp_path / "landing" / name).write_text(
            "\n".join(["Symbol,Date,Close", *lines, "NEW,2024-01-02,5"])
        )
        os.utime(tmp_path / "landing" / name, (mtime, mtime))

    def run_nightly(job_dir):
        paths = [
            str(tmp_path / name) for name in ("landing", "models", job_dir, "bars")
        ]
        main(["nightly", *paths, "2024-01-01"])
        return collect_sorted_rows(
            NightlyTrading(spark, paths[2], forecaster, policy).ledger()
        )

    forecaster = LstmForecaster.untrained(3, 2)
    policy = QNetwork.untrained(3, seed=3)
    for name, model in (("main", forecaster), ("online", policy)):
        ModelStore(spark, f"{tmp_path}/models").save(name, model)
    bars = [
        (day, "ABC", date(2023, 12, day), 9 * math.sin(day)) for day in range(1, 20)
    ]
    schema = "bar_id BIGINT, symbol STRING, trade_date DATE, close_price DOUBLE"
    make_df(spark, bars, schema).write.parquet(f"{tmp_path}/bars")
    (tmp_path / "landing").mkdir()

    write_landing_file("first.csv", 1e9, range(1, 21), 0)
    before = run_nightly("nights")
    write_landing_file("_correction.csv", 2e9, [10, 21], -4)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(NightlyTrading, "_restate", simulate_crash)
        run_nightly("nights")
    after = run_nightly("nights")
    assert after == run_nightly("nights") == run_nightly("at-once")
    assert (
        len(after) == 21
        and after[:9] == before[:9]
        and after[9][2] == pytest.approx(before[9][2] - 4)
    )

    main(
        [
            "publish-profits",
            f"{tmp_path}/bars",
            f"{tmp_path}/models",
            f"{tmp_path}/tables",
            "--table",
            "by_date",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/tables/by_date").count() == 19 - 4
    main(
        [
            "read-csv",
            f"{tmp_path}/landing",
            "--column",
            "Close=string",
            "--output",
            f"{tmp_path}/typed",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/typed").dtypes[-2:] == [
        ("Date", "date"),
        ("Close", "string"),
    ]
    main(["superseded", f"{tmp_path}/nights"])


def test_forecaster_without_training_windows_is_marked_untrained(
    spark, landing, tmp_path
):
    main(["prepare", landing, f"{tmp_path}/prepared"])
    main(
        [
            "forecast",
            *(f"{tmp_path}/{name}" for name in ("prepared", "models", "reports")),
            *SMALL_MODEL_ARGS,
            "--window",
            "90",
        ]
    )
    assert collect_sorted_rows(ModelStore(spark, f"{tmp_path}/models").contents()) == [
        ("forecaster", "main", 0)
    ]


def test_live_job_uses_scalers_from_prepared_bars(spark, small_data, tmp_path):
    spark.read.parquet(f"{small_data}/ticks.parquet").repartition(2).write.parquet(
        f"{tmp_path}/feed"
    )
    main(["prepare-bars", f"{small_data}/daily_bars.parquet", f"{tmp_path}/prepared"])
    paths = [f"{tmp_path}/{name}" for name in ("feed", "job", "prepared/scalers")]
    main(["live", "scaler-drift", *paths, "--max-files", "1", "--finish"])
    ranges = spark.read.parquet(f"{tmp_path}/job/ranges/version=1")
    assert_same_rows(ranges, fetch_sql_rows(small_data, live_sql.STREAM_SCALER_DRIFT))


@pytest.mark.parametrize(
    "command", [[], ["query"], *(["live", job] for job in LIVE_JOBS)], ids=" ".join
)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: marketflow" in capsys.readouterr().out
