"""Tests that the CSV handoff avoids unnecessary work. All responses, files and corruption are synthetic."""

from datetime import datetime

from tests.odd_market import coin_body
from tests.support import assert_same_rows, make_df, sorted_tuples
from tests.test_unreadable_files import (
    corrupt_first_attempt,
    flip_bit,
    write_with_checksum,
)
from tickerloom.jobs import handoff
from tickerloom.sources import coin_responses, history_files


def test_older_pull_is_parsed_only_if_latest_yields_no_lines(
    spark, tmp_path, monkeypatch
):
    original_parse = coin_responses.parse_coin_pulls
    parsed_pull_ids = []

    def spy_parse(payloads):
        parsed_pull_ids.extend(
            row.pull_id for row in payloads.select("pull_id").collect()
        )
        return original_parse(payloads)

    old_body = coin_body([[0, 1.0]])
    new_body = coin_body([[0, 2.0]])
    bodies = [
        ("sound", old_body),
        ("sound", new_body),
        ("flawed", old_body),
        ("flawed", new_body.replace("2.0", "2.0, 3.0")),
    ]
    rows = [
        (pull_id, asset, datetime(2024, 1, 1), 200, body)
        for pull_id, (asset, body) in enumerate(bodies)
    ]
    monkeypatch.setattr(coin_responses, "parse_coin_pulls", spy_parse)

    skipped_df = handoff.write_coin_files(
        make_df(spark, "coin_payloads", rows), str(tmp_path)
    )

    prices = {
        path.stem: path.read_text().splitlines()[1].split(",")[1]
        for path in tmp_path.rglob("*.csv")
    }
    assert prices == {"coin_history_24h_sound": "2.0", "coin_history_24h_flawed": "1.0"}
    assert (
        parsed_pull_ids.count(0),
        parsed_pull_ids.count(1),
        sorted_tuples(skipped_df),
    ) == (0, 1, [])


def test_whole_file_read_matches_split_read_without_join(
    spark, tmp_path, small_splits, monkeypatch, capsys
):
    bom = "\ufeff".encode()
    contents = [
        b"",
        b"\n",
        b"a",
        b"a\r",
        b"a\n\r",
        b"a\r\r\n\nb\rc\n\n",
        b'"a,b",\xff\n\xfe',
        bom,
        bom + b"a\r\nb",
    ]
    for index, content in enumerate(
        [*contents, b"".join(b"%d,x\n" % line for line in range(2000))]
    ):
        (tmp_path / f"coin_history_24h_{index}, é.csv").write_bytes(content)

    whole_file_df = history_files.read_folder_lines(spark, str(tmp_path), "coin")
    monkeypatch.setattr(history_files, "WHOLE_FILE_BYTES", 0, raising=False)
    split_df = history_files.read_folder_lines(spark, str(tmp_path), "coin")

    whole_file_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert whole_file_df.dtypes == split_df.dtypes
    assert sorted(map(repr, whole_file_df.collect())) == sorted(
        map(repr, split_df.collect())
    )


def test_small_file_is_unreadable_only_if_all_attempts_fail(
    spark, tmp_path, monkeypatch
):
    assets = ("lost", "shaky", "sound")
    paths = {
        asset: write_with_checksum(
            spark, tmp_path / f"coin_history_24h_{asset}.csv", "abc"
        )
        for asset in assets
    }
    flip_bit(paths["lost"], 0)
    corrupt_first_attempt(monkeypatch, "history_files", paths["shaky"])

    lines = history_files.read_folder_lines(spark, str(tmp_path), "coin").select(
        "asset", "flaw", "line"
    )

    assert_same_rows(
        lines,
        [("lost", "unreadable", None), ("shaky", None, "abc"), ("sound", None, "abc")],
    )
