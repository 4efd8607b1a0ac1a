"""Queries that run the dashboard pipeline end to end."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import sheet_set
from tickerloom.jobs.daily_run import DailyRun
from tickerloom.plans.inputs import Inputs
from tickerloom.sinks.store import Store


def dashboard_daily_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run both ingestion jobs and then all six page jobs, or resume an interrupted run on the same inputs.

    Returns one row per output table with its total and non-null row counts, so days with incomplete data are
    easy to spot.
    """
    return DailyRun(data_dir, Store.open(spark, output)).run_all()


def dashboard_sheet_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the main dashboard's 13 sheets to one directory, each as a single CSV at a fixed path.

    Reads the files back as a front end would. Returns one row per numeric cell, with its position, row label
    and column header.
    """
    inputs = Inputs(spark, data_dir)
    store = Store.open(spark, output)
    page_assets = inputs.table("page_assets")
    rules = inputs.table("anomaly_rules")
    sheet_set.publish_sheet_set(
        store, inputs.quotes(), inputs.bars(), page_assets, rules
    )
    return sheet_set.read_sheet_set(store)
