"""Machine learning jobs that run on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.learning import curves, errors, forecast, imputation, index, profiles
from lanewise.models.layers import Layers


def flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly flow two days ahead and return predicted and actual values."""
    return forecast.flow_forecast(Layers(spark, data_dir).total_hours())


def speed_flow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a speed-flow curve for each series."""
    return curves.speed_flow_curve(Layers(spark, data_dir).total_hours())


def speed_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hourly speeds, and predict holdout speeds for evaluation."""
    return imputation.speed_imputation(Layers(spark, data_dir).total_hours())


def data_error_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the error probability for each hour in the holdout set."""
    return errors.data_error_classifier(Layers(spark, data_dir).total_hours())


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by their workday traffic profile."""
    return profiles.profile_clusters(Layers(spark, data_dir).total_hours())


def traffic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily network traffic index, adjusted for changes in site coverage."""
    return index.traffic_index(Layers(spark, data_dir).daily_total())
