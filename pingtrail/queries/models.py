"""Queries that fit models and return their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingtrail.functions.zones import MUNICIPALITY, UNDERSCORE_MUNICIPALITY
from pingtrail.models import activity, forecast, gap_filling, gravity, next_zone
from pingtrail.operators.tracks import moves
from pingtrail.operators.travel import zone_outflow
from pingtrail.plans.models import fit_home_model
from pingtrail.sources.dataset import DataFolder, Dataset
from pingtrail.sources.scratch import scratch_path


def home_model(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Predict each device's home municipality with a model trained on self-reported homes."""
    data = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "home-model")
    cutoff = data.study.held_out_answers
    return fit_home_model(
        spark,
        data.location(),
        data.path("home_survey"),
        output_path,
        held_out_answers=cutoff,
    )


def tract_activity_types(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Cluster tracts by hourly activity profile into four types, from residential (0) to daytime destination (3)."""
    return activity.cluster_activity_profiles(
        activity.build_hourly_profiles(Dataset(spark, data_dir).pings())
    )


def gravity_model(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compare observed flows between municipalities with gravity model predictions from population and distance."""
    data = Dataset(spark, data_dir)
    return gravity.fit_gravity_model(
        moves(data.pings(), MUNICIPALITY), data.table("municipalities")
    )


def next_zone_model(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Predict each device's next destination from each municipality it leaves on the held-out days."""
    data = Dataset(spark, data_dir)
    return next_zone.predict_next_zone(
        moves(data.pings(), UNDERSCORE_MUNICIPALITY), data.study.held_out_pings
    )


def outflow_forecast(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the forecast and actual device outflow per municipality for five held-out days."""
    data = Dataset(spark, data_dir)
    outflow = zone_outflow(data.pings(), UNDERSCORE_MUNICIPALITY)
    return forecast.forecast_outflow(
        outflow, data.study.held_out_pings
    ).withColumnRenamed("zone", "municipio")


def trajectory_gap_filling(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each device's hourly tract on its active days, imputing the most likely tract for missing hours."""
    return gap_filling.fill_gaps(Dataset(spark, data_dir).pings())
