"""Tests for the daily run and the CLI."""

import math
import shutil
from contextlib import suppress
from datetime import datetime
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.odd_market import coin_body
from tests.support import assert_same_rows, run_reference_sql, write_table
from tickerloom import cli
from tickerloom.jobs import daily_run, pages
from tickerloom.jobs.daily_run import JOB_VALUE_COLUMNS, DailyRun
from tickerloom.plans.catalog import QUERIES
from tickerloom.plans.dashboard import dashboard_daily_run


def expected_outputs(market_dir: str, work_dir: Path) -> dict[str, pa.Table]:
    """Refresh both histories with the reference SQL, then run each page's reference SQL on the result."""
    for name in ("assets", "page_assets", "watchlists", "anomaly_rules"):
        shutil.copy(f"{market_dir}/{name}.parquet", work_dir)
    coins = run_reference_sql(market_dir, "coin_history_ingest")
    stocks = run_reference_sql(market_dir, "stock_history_ingest")
    sources = {
        "coin": (
            coins,
            coins["unix_ms"],
            "parts/quotes",
            pc.field("status") == "usable",
        ),
        "stock": (
            stocks,
            stocks["seq"].cast(pa.int64()),
            "parts/bars",
            pc.field("usable"),
        ),
    }
    outputs = {}
    for kind, (ingested, row_ids, archive_query, is_usable) in sources.items():
        refreshed_assets = run_reference_sql(market_dir, f"parts/{kind}_pulls").filter(
            is_usable
        )["asset"]
        unchanged = run_reference_sql(market_dir, archive_query).filter(
            ~pc.field("asset").isin(refreshed_assets)
        )
        history = pa.concat_tables(
            [ingested.append_column("row_id", row_ids), unchanged],
            promote_options="default",
        )
        pq.write_table(history, work_dir / f"{kind}_history.parquet")
        outputs[f"{kind}_history"] = history
    return outputs | {
        job: run_reference_sql(str(work_dir), job)
        for job in JOB_VALUE_COLUMNS
        if job not in outputs
    }


def output_counts(outputs: dict[str, pa.Table]) -> list[tuple]:
    return [
        (
            job,
            table.num_rows,
            sum(
                value is not None and math.isfinite(value)
                for value in table[JOB_VALUE_COLUMNS[job]].to_pylist()
            ),
        )
        for job, table in outputs.items()
    ]


def test_daily_run_builds_all_pages_from_refreshed_histories(
    spark, sample_market, store, tmp_path
):
    expected = expected_outputs(sample_market, tmp_path)

    assert_same_rows(
        dashboard_daily_run(spark, sample_market, store.root), output_counts(expected)
    )
    for job in list(JOB_VALUE_COLUMNS)[2:]:
        assert_same_rows(
            store.table(job).read().select(*expected[job].schema.names), expected[job]
        )
        assert store.page(job).exists()


def test_restart_finishes_run_and_skips_completed_jobs(
    spark, odd_market, store, tmp_path, monkeypatch
):
    def failing_publish(*_):
        raise OSError("stopped")

    run = DailyRun(odd_market, store)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(pages, "publish_drawdowns", failing_publish)
        run.run_all("monday")
    assert [job for job in JOB_VALUE_COLUMNS if not store.table(job).exists()] == [
        pages.DRAWDOWN_PAGE,
        pages.ANOMALY_PAGE,
    ]

    assert_same_rows(
        run.run_all("monday"), output_counts(expected_outputs(odd_market, tmp_path))
    )
    assert [store.table(job).version for job in JOB_VALUE_COLUMNS] == [1] * len(
        JOB_VALUE_COLUMNS
    )

    cli.main(
        [
            "run",
            "--input",
            odd_market,
            "--output",
            store.root,
            "--job",
            pages.DRAWDOWN_PAGE,
        ]
    )
    assert [job for job in JOB_VALUE_COLUMNS if store.table(job).version == 2] == [
        pages.DRAWDOWN_PAGE
    ]


def test_incomplete_run_resumes_on_any_day_unless_inputs_change(
    odd_market, store, tmp_path, monkeypatch
):
    inputs = Path(shutil.copytree(odd_market, tmp_path / "inputs"))
    days = count(738_000)
    monkeypatch.setattr(
        daily_run,
        "datetime",
        SimpleNamespace(now=lambda _: datetime.fromordinal(next(days))),
    )
    monkeypatch.setattr(DailyRun, "report", lambda *_: None)

    def run_and_record_jobs(
        input_dir: Path | str, fail_at: str | None = None
    ) -> set[str]:
        completed_jobs = set()

        def fake_run_job(_, job: str) -> None:
            if job == fail_at:
                raise OSError("stopped")
            completed_jobs.add(job)

        monkeypatch.setattr(DailyRun, "run_job", fake_run_job)
        with suppress(OSError):
            DailyRun(str(input_dir), store).run_all()
        return completed_jobs

    assert run_and_record_jobs(inputs, fail_at=pages.ANOMALY_PAGE) == set(
        JOB_VALUE_COLUMNS
    ) - {pages.ANOMALY_PAGE}
    assert run_and_record_jobs(inputs) == {pages.ANOMALY_PAGE}
    assert run_and_record_jobs(inputs, fail_at=pages.ANOMALY_PAGE) == set(
        JOB_VALUE_COLUMNS
    ) - {pages.ANOMALY_PAGE}
    write_table(inputs, "coin_payloads", [])
    assert run_and_record_jobs(inputs, fail_at=pages.ANOMALY_PAGE) == set(
        JOB_VALUE_COLUMNS
    ) - {pages.ANOMALY_PAGE}
    assert run_and_record_jobs(odd_market) == set(JOB_VALUE_COLUMNS)


def test_run_job_raises_on_missing_history_or_unknown_job(odd_market, store):
    with pytest.raises(FileNotFoundError, match="coin_history"):
        DailyRun(odd_market, store).run_job(pages.COMPARISON_PAGE)
    with pytest.raises(ValueError, match="no job"):
        DailyRun(odd_market, store).run_job("unknown")


def test_cli_lists_and_runs_queries_and_prints_output_paths(odd_market, store, capsys):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )

    cli.main(
        ["query", "coin_pull_audit", "--input", odd_market, "--output", store.root]
    )
    assert "lost_timestamps" in capsys.readouterr().out

    cli.main(["outputs", "--output", store.root])
    output_paths = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert_same_rows(
        pq.read_table(output_paths["tables/coin_pull_audit_result"]),
        run_reference_sql(odd_market, "coin_pull_audit"),
    )


def test_cli_loads_json_and_csv_folders(store, tmp_path, capsys):
    (tmp_path / "in" / "a").mkdir(parents=True)
    (tmp_path / "in" / "a" / "pull.json").write_text(coin_body([[1, 1.0], [2, 2.0]]))
    (tmp_path / "in" / "stock_history_24h_A.csv").write_text(
        "close,date\n1,2023-01-02\n"
    )

    cli.main(
        ["load-json", "coin", "--input", str(tmp_path / "in"), "--output", store.root]
    )
    cli.main(
        ["load-csv", "stock", "--input", str(tmp_path / "in"), "--output", store.root]
    )

    assert capsys.readouterr().out.splitlines() == [
        "The history has 2 rows.",
        "Loaded 1 lines.",
    ]
