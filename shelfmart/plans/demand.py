"""Demand planning over the staged sales lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators.demand import title_demand
from shelfmart.operators.staging import accepted_lines, stage_sales
from shelfmart.plans.members import unify_spellings
from shelfmart.session import new_run_dir

FORECAST_FROM = dt.date(2025, 10, 1)


def forecast_title_demand(spark: SparkSession, data_dir: str, first_day: dt.date = FORECAST_FROM) -> DataFrame:
    """Units that each title is expected to sell in the quarter from ``first_day``, beside those it sold.

    Titles are counted under one spelling each."""
    path = new_run_dir(spark, "respelled-lines")
    unify_spellings(spark, data_dir, path)
    return title_demand(accepted_lines(stage_sales(spark.read.parquet(path))), first_day)
