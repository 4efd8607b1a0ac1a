"""Tests for file reads that fail immediately or partway through. All files and corruption are synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest

from tests.odd_market import coin_body
from tests.support import assert_same_rows, measure_io_bytes, sorted_tuples
from tickerloom.cli import main
from tickerloom.files import Location
from tickerloom.jobs import ingest
from tickerloom.runtime import checkpoint
from tickerloom.sources.history_files import read_folder_lines
from tickerloom.sources.responses import read_landed_responses


def write_with_checksum(spark, path: Path, text: str) -> Path:
    Location(spark, str(path)).create(text)
    return path


def flip_bit(path: Path, offset_fraction: float) -> None:
    """Flip a bit at a fraction of the file's length to break or restore its checksum, preserving size and mtime."""
    content = bytearray(path.read_bytes())
    original_stat = path.stat()
    content[int(offset_fraction * (len(content) - 1))] ^= 1
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_unreadable_history_file_is_skipped_entirely_and_others_load(
    spark, store, tmp_path
):
    input_dir = tmp_path / "files"
    quotes_csv = "header\n" + "".join(
        f"{number},1,2,3,1970-01-01 00:00:00\n" for number in range(20_000)
    )
    closes_csv = "date,close\n" + "1970-01-02,1\n" * 40_000
    for asset, offset_fraction in {"start": 0, "middle": 0.5, "end": 1}.items():
        flip_bit(
            write_with_checksum(
                spark, input_dir / f"coin_history_24h_{asset}.csv", quotes_csv
            ),
            offset_fraction,
        )
    flip_bit(
        write_with_checksum(
            spark, input_dir / "stock_history_24h_MIDDLE.csv", closes_csv
        ),
        0.5,
    )
    write_with_checksum(
        spark, input_dir / "coin_history_24h_sound.csv", quotes_csv + "cut off"
    )
    other_files = {
        "coin_history_24h_cannot:open.csv": quotes_csv,
        "coin_history_24h_empty.csv": "",
        "coin_history_24h_blank.csv": "\n",
        "stock_history_24h_MARKED.csv": "\ufeffdate,close\r\n1970-01-02,1\r\n",
        "notes.txt.gz": "no gzip",
    }
    for name, text in other_files.items():
        (input_dir / name).write_bytes(text.encode())

    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        main(["audit-csv", "--input", str(input_dir), "--output", store.root])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    unreadable_assets = ["cannot:open", "end", "middle", "start"]
    assert_same_rows(
        store.table("history_file_audit").read().drop("file_path", "market"),
        [
            *[
                (asset, "unreadable", None, None, None)
                for asset in [*unreadable_assets, "MIDDLE"]
            ],
            ("sound", "loaded", 20_000, 1, date(1970, 1, 1)),
            ("MARKED", "loaded", 1, 0, date(1970, 1, 2)),
            ("blank", "no_rows", 0, 0, None),
            ("empty", "empty", None, None, None),
            (None, "stray", None, None, None),
        ],
    )
    assert sorted_tuples(
        store.table("coin_file_rows").read().groupBy("asset").count()
    ) == [("sound", 20_000)]
    assert sorted_tuples(store.table("stock_file_rows").read().select("asset")) == [
        ("MARKED",)
    ]
    skipped_df = (
        store.table("coin_files_skipped")
        .read()
        .filter("reason = 'unreadable'")
        .select("file_path")
    )
    assert sorted_tuples(skipped_df) == [
        (f"coin_history_24h_{asset}.csv",) for asset in unreadable_assets
    ]


def test_unreadable_response_is_quarantined_then_ingested_once_readable(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landed"
    write_with_checksum(spark, landing_dir / "sound/pull.json", coin_body([[0, 1.0]]))
    corrupt_path = write_with_checksum(
        spark, landing_dir / ".damaged/pull.json", coin_body([[0, 2.0]])
    )
    (landing_dir / "index.json").write_text("{}")

    def flip_bit_and_ingest() -> list[tuple]:
        flip_bit(corrupt_path, 0.5)
        return sorted_tuples(
            ingest.ingest_coins(
                store, read_landed_responses(spark, str(landing_dir))
            ).select("asset", "price")
        )

    assert flip_bit_and_ingest() == [("sound", 1.0)]
    assert sorted_tuples(
        store.table("coin_pull_quarantine").read().select("asset", "reason")
    ) == [(".damaged", "unreadable")]
    assert flip_bit_and_ingest() == [(".damaged", 2.0), ("sound", 1.0)]


def corrupt_first_attempt(monkeypatch, module: str, path: Path) -> None:
    """Corrupt a file, then restore it once the given ``sources`` module has checkpointed its first read attempt."""

    def checkpoint_and_restore_file(df):
        checkpointed_df = checkpoint(df)
        flip_bit(path, 0.5)
        monkeypatch.setattr(f"tickerloom.sources.{module}.checkpoint", checkpoint)
        return checkpointed_df

    flip_bit(path, 0.5)
    monkeypatch.setattr(
        f"tickerloom.sources.{module}.checkpoint", checkpoint_and_restore_file
    )


def test_only_failed_history_file_is_retried(spark, tmp_path, monkeypatch):
    lines = [f"{number},1,2,3,1970-01-01 00:00:00" for number in range(10_000)]
    flaky_path = write_with_checksum(
        spark, tmp_path / "coin_history_24h_shaky 5%+.csv", "\n".join(lines)
    )
    large_path = write_with_checksum(
        spark, tmp_path / "coin_history_24h_large.csv", ("0" * 999 + "\n") * 5_000
    )
    corrupt_first_attempt(monkeypatch, "history_files", flaky_path)
    results = []

    bytes_read, _ = measure_io_bytes(
        spark, lambda: results.append(read_folder_lines(spark, str(tmp_path), "coin"))
    )

    assert_same_rows(
        results[0].filter("asset != 'large'").select("line_no", "line"),
        list(enumerate(lines, 1)),
    )
    assert large_path.stat().st_size < bytes_read < 1.5 * large_path.stat().st_size


@pytest.mark.parametrize("one_slot", [False, True])
def test_retried_response_is_returned_exactly_once(
    spark, tmp_path, monkeypatch, one_slot
):
    assets = ("lost", "shaky", "sound")
    paths = {
        asset: write_with_checksum(spark, tmp_path / asset / "pull.json", "{}")
        for asset in assets
    }
    flip_bit(paths["lost"], 0)
    corrupt_first_attempt(monkeypatch, "responses", paths["shaky"])
    if one_slot:
        monkeypatch.setattr("tickerloom.sources.folders._SLOT", "0")

    responses_df = read_landed_responses(spark, str(tmp_path)).select(
        "asset", "body", "unreadable"
    )

    assert sorted_tuples(responses_df) == [
        ("lost", None, True),
        ("shaky", "{}", False),
        ("sound", "{}", False),
    ]
