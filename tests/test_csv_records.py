"""Round-trip tests for reading CSV files across input splits. All cell values are synthetic test data."""

import csv
import random

import pytest
from pyspark.errors import PySparkException

from tickerloom.runtime import checkpoint
from tickerloom.sources import csv_records as module
from tickerloom.sources.csv_records import read_csv_records

CELL_FRAGMENTS = [
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ",",
    '","',
    " ",
    "é",
    "1.5",
    "\\",
]


def write_sheet(path, line_ending: str, seed: int) -> list[list[str]]:
    """Write a CSV file with blank lines and multiline cells (one spanning several splits), and return its records."""
    rng = random.Random(seed)
    records = [
        ["".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(1000)
    ]
    records[400][1] = "looks,like,a record\n" * 400
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        for record in records:
            csv.writer(
                csv_file,
                lineterminator=line_ending * rng.choice([1, 1, 3]),
                quoting=csv.QUOTE_ALL,
            ).writerow(record)
        csv_file.write("without,an,ending")
    return [*records, ["without", "an", "ending"]]


def test_reads_multiline_cells_across_multiple_tasks(
    spark, tmp_path, as_if_large, small_splits, monkeypatch
):
    line_endings = {"unix.csv": "\n", "windows.csv": "\r\n"}
    partition_sizes = []
    expected = {
        name: write_sheet(tmp_path / name, line_ending, len(name))
        for name, line_ending in line_endings.items()
    }

    def checkpoint_spy(lines_df):
        checkpointed_df = checkpoint(
            lines_df.selectExpr("*", "spark_partition_id() AS task")
        )
        partition_sizes.extend(
            count for _, count in checkpointed_df.groupBy("task").count().collect()
        )
        return checkpointed_df

    monkeypatch.setattr(module, "checkpoint", checkpoint_spy)

    actual = sorted(
        read_csv_records(
            spark, *[str(tmp_path / name) for name in line_endings]
        ).collect()
    )

    for name, records in expected.items():
        assert [row[1:] for row in actual if row.url.endswith(name)] == list(
            enumerate(records)
        )
    assert (
        len(partition_sizes) > 4 and max(partition_sizes) < sum(partition_sizes) / 2.5
    )


def test_rejects_unclosed_quote(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\n1,"cut off\n2,3\n')

    with pytest.raises(PySparkException, match="never closed in .*cut.csv"):
        read_csv_records(spark, str(tmp_path / "cut.csv")).collect()


def test_empty_file_has_no_records(spark, tmp_path):
    (tmp_path / "empty.csv").touch()

    assert read_csv_records(spark, str(tmp_path / "empty.csv")).isEmpty()
