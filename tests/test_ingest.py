"""Tests for ingestion across multiple runs. All responses are synthetic."""

import os
from datetime import date, datetime

import pytest

from tests.odd_market import coin_body, stock_body
from tests.support import make_df, sorted_tuples
from tickerloom.jobs import files, ingest
from tickerloom.sources import coin_responses, stock_responses
from tickerloom.sources.responses import read_landed_responses


def make_payloads_df(spark, *rows):
    """Build a payloads DataFrame from (pull_id, asset, fetch hour, body) tuples."""
    payload_rows = [
        (pull_id, asset, datetime(2024, 1, 1, hour), 200, body)
        for pull_id, asset, hour, body in rows
    ]
    return make_df(spark, "coin_payloads", payload_rows)


def stock_body_from_closes(**closes_by_day):
    return stock_body(
        *[
            {"date": f"2023-01-0{day_key[-1]}", "close": close}
            for day_key, close in closes_by_day.items()
        ]
    )


def test_pull_replaces_only_its_own_coin_history(spark, store):
    two_point_body = coin_body([[1, 1.0], [2, 2.0]])
    names = ["replaced", "failed", "untouched", "emptied", "stale"]
    ingest.ingest_coins(
        store,
        make_payloads_df(
            spark,
            *[(pull_id, name, 5, two_point_body) for pull_id, name in enumerate(names)],
        ),
    )
    second_batch = make_payloads_df(
        spark,
        (11, "replaced", 6, coin_body([[3, 3.0]])),
        (12, "failed", 6, two_point_body[:-5]),
        (13, "emptied", 6, coin_body([])),
        (14, "stale", 4, coin_body([[9, 9.0]])),
    )
    expected = [
        (name, unix_ms)
        for name in ("failed", "stale", "untouched")
        for unix_ms in (1, 2)
    ] + [("replaced", 3)]

    for _ in range(2):
        assert sorted_tuples(
            ingest.ingest_coins(store, second_batch).select("asset", "unix_ms")
        ) == sorted(expected)
        quarantined_df = store.table("coin_pull_quarantine").read()
        assert sorted_tuples(quarantined_df.select("pull_id", "reason", "body")) == [
            (12, "bad_json", two_point_body[:-5])
        ]


def test_out_of_range_timestamp_does_not_block_other_coins(spark, store):
    payloads = make_payloads_df(
        spark,
        (1, "a", 0, coin_body([[1e18, 1], [1e30, 2]])),
        (2, "b", 0, coin_body([[0, 3]])),
    )

    history = ingest.ingest_coins(store, payloads)

    assert sorted_tuples(history.select("asset", "price", "utc_text")) == [
        ("a", 1.0, None),
        ("b", 3.0, "1970-01-01 00:00:00"),
    ]


def test_archive_is_used_only_for_coins_never_pulled(spark, store):
    archive = make_df(
        spark,
        "coin_history",
        [(1, "a", 1, 1.0), (2, "b", 1, 2.0), (2, "b", 1, 2.0), (3, "c", 1, 3.0)],
    )
    ingest.ingest_coins(
        store,
        make_payloads_df(
            spark, (1, "a", 0, coin_body([[5, 5.0]])), (2, "c", 0, coin_body([]))
        ),
        archive,
    )

    history = ingest.ingest_coins(
        store, make_payloads_df(spark, (3, "a", 1, None)), archive
    )

    assert sorted_tuples(history.select("asset", "price", "pull_id")) == [
        ("a", 5.0, 1),
        ("b", 2.0, None),
    ]


def test_stock_ingest_preserves_extra_fields_and_quarantines_undated_records(
    spark, store
):
    body = stock_body(
        {"date": "2023-01-02", "close": 2, "label": "Jan", "vwap": 1.5},
        {"date": "2023-13-01"},
        {},
    )

    for _ in range(2):
        history = ingest.ingest_stocks(
            store, make_payloads_df(spark, (1, "^A", 0, body), (2, "B", 0, "{}"))
        )

    assert history.select("asset", "extra_fields").collect() == [
        ("^A", {"label": '"Jan"', "vwap": "1.5"})
    ]
    assert sorted_tuples(
        store.table("stock_pull_quarantine").read().select("pull_id", "reason")
    ) == [(2, "bad_records")]
    quarantined_df = (
        store.table("stock_record_quarantine").read().select("record_no", "reason")
    )
    assert sorted_tuples(quarantined_df) == [(1, "bad_date"), (2, "no_date")]


def test_duplicate_keys_in_extra_field_do_not_invalidate_pull(spark, store):
    duplicate_key_body = r"""{"historical": [
        {"date": "2023-01-02", "close": "2", "x": {"a":1,"a":"s\"b"}},
        {"date": "2023-01-01", "close": 1, "x": null}
    ]}"""
    ingest.ingest_stocks(
        store,
        make_payloads_df(
            spark, (1, "A", 0, stock_body_from_closes(day1=5.0, day2=6.0))
        ),
    )

    history = ingest.ingest_stocks(
        store, make_payloads_df(spark, (2, "A", 1, duplicate_key_body))
    )

    assert history.orderBy("row_id").select(
        "close_price", "extra_fields", "pull_id"
    ).collect() == [
        (1.0, {"x": "null"}, 2),
        (None, {"x": r'{"a":1,"a":"s\"b"}'}, 2),
    ]
    assert sorted_tuples(
        stock_responses.profile_record_fields(
            make_payloads_df(spark, (2, "A", 1, duplicate_key_body))
        )
    ) == [
        ("A", "close", 2, 0, 1, 0),
        ("A", "date", 2, 0, 0, 0),
        ("A", "x", 2, 1, 0, 0),
    ]


def test_extra_fields_can_be_exported(spark, store):
    body = stock_body(
        {"date": "2023-01-02", "label": 'Jan 2, "23"', "vwap": 1.5},
        {"date": "2023-01-03"},
    )

    exported_df = files.export_stock_files(
        store,
        ingest.ingest_stocks(store, make_payloads_df(spark, (1, "A", 0, body))),
        ["label", "vwap"],
    )

    assert sorted_tuples(exported_df.select("label", "vwap")) == [
        ('Jan 2, "23"', "1.5"),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("classify", "good"),
    [
        (coin_responses.parse_coin_pulls, coin_body([[1, 1.0]])),
        (stock_responses.classify_stock_pulls, stock_body_from_closes(day1=1.0)),
    ],
    ids=["coin", "stock"],
)
def test_body_must_be_exactly_one_json_object(spark, classify, good):
    invalid_bodies = [
        good + '],"x":[1',
        '{}],"items":[' + good,
        good + "]}",
        good + '],"closed":true}',
        f"{good},{good}",
        f"[{good}]",
    ]

    classified_df = classify(
        make_payloads_df(
            spark,
            *[(n, "a", 0, body) for n, body in enumerate([good, *invalid_bodies])],
        )
    )

    assert sorted_tuples(classified_df.select("pull_id", "status")) == list(
        enumerate(["usable"] + ["bad_json"] * len(invalid_bodies))
    )


def test_stock_close_upsert_is_idempotent(spark, store):
    bars = [(day, "A", date(2023, 1, day), None, None, None, 1.0) for day in (1, 2, 3)]
    ingest.import_stock_closes(store, make_df(spark, "stock_history", bars))
    payloads = make_payloads_df(
        spark, (1, "A", 0, stock_body_from_closes(day2=1.0, day3=None, day4=4.0))
    )

    first, second = (
        ingest.upsert_stock_closes(store, payloads).orderBy("trade_date").collect()
        for _ in range(2)
    )

    assert [row.action for row in first] == ["kept", "unchanged", "updated", "inserted"]
    assert [row.action for row in second] == [
        "kept",
        "unchanged",
        "unchanged",
        "unchanged",
    ]
    assert (
        [row.close_price for row in first]
        == [row.close_price for row in second]
        == [1.0, 1.0, None, 4.0]
    )


def test_late_pull_splits_close_version_and_replay_is_idempotent(spark, store):
    first_pull, middle_pull, last_pull = [
        (hour, "A", hour, stock_body_from_closes(day1=close))
        for hour, close in ((1, 5.0), (2, 6.0), (3, 5.0))
    ]

    def record_versions(*rows):
        return sorted_tuples(
            ingest.record_close_versions(store, make_payloads_df(spark, *rows)).drop(
                "asset", "trade_date"
            )
        )

    assert record_versions(first_pull, last_pull) == [(1, 5.0, 1, None)]
    assert (
        record_versions(middle_pull)
        == record_versions(first_pull, middle_pull)
        == [(1, 5.0, 1, 2), (2, 6.0, 2, 3), (3, 5.0, 3, None)]
    )


def test_landed_responses_are_ordered_by_modification_time(spark, store, tmp_path):
    folder = tmp_path / "landed" / "^A B.C"
    folder.mkdir(parents=True)
    for name, close, mtime in (("a", 2.0, 2_000), ("b", 1.0, 1_000)):
        (folder / f"{name}.json").write_text(stock_body_from_closes(day1=close))
        os.utime(folder / f"{name}.json", (mtime, mtime))

    history = ingest.ingest_stocks(
        store, read_landed_responses(spark, str(folder.parent))
    )

    assert sorted_tuples(history.select("asset", "close_price")) == [("^A B.C", 2.0)]
