"""Machine learning models trained on fleet data."""

from pyspark.sql import DataFrame, SparkSession

from larkhouse.learning.activity import predict_hourly_detections
from larkhouse.learning.flags import score_unlikely_flags
from larkhouse.learning.rhythms import cluster_hourly_profiles
from larkhouse.queries.common import open_inputs, open_models


def hourly_activity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted detection counts for each device-hour that has a reading."""
    models = open_models(spark, folder)
    return predict_hourly_detections(models.accepted, models.readings)


def unlikely_flag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each raw detection is flagged as unlikely, including rows with a null flag."""
    return score_unlikely_flags(open_inputs(spark, folder)["detections"])


def species_rhythm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group frequently detected species into four clusters by hourly activity profile."""
    return cluster_hourly_profiles(open_models(spark, folder).facts)
