"""The job that fits the home model and publishes its predictions."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pingtrail.models.home import predict_homes
from pingtrail.sources.dataset import SCHEMAS, Study
from pingtrail.sources.days import ALL_DATES, Days
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.pings import Locations, PingSource

log = logging.getLogger(__name__)


def fit_home_model(
    spark: SparkSession,
    pings: Locations,
    survey: str,
    output: str,
    days: Days = ALL_DATES,
    held_out_answers: date = Study.held_out_answers,
) -> DataFrame:
    """Write each device's predicted home municipality (homes/) and the accuracy on held-out answers (accuracy.csv)."""
    folder = Folder(spark, output)
    survey_df = spark.read.schema(SCHEMAS["home_survey"]).parquet(survey)
    predictions_df, num_holdout_devices, accuracy = predict_homes(
        PingSource(spark, pings).read(days), survey_df, held_out_answers
    )
    predictions_df.write.parquet(folder / "homes")
    folder.write_text(
        "accuracy.csv",
        f"held_out_devices,accuracy\n{num_holdout_devices},{'' if accuracy is None else accuracy}\n",
    )
    log.info(
        "Home model: accuracy %s on %d held-out devices", accuracy, num_holdout_devices
    )
    return spark.read.schema(predictions_df.schema).parquet(folder / "homes")
