"""Shared query helpers for opening inputs and creating scratch warehouses, plus default dates and timestamps."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from larkhouse.jobs.warehouse import Warehouse
from larkhouse.plans.models import Models
from larkhouse.session import configure
from larkhouse.sources.inputs import Inputs
from larkhouse.sources.scratch import new_scratch_path

# Fixed defaults for reproducible results: the 2026 season's last bronze load and last delivery, in UTC,
# and the local date range shown on its dashboard.
LAST_LOAD = datetime(2026, 11, 2)
LAST_DELIVERY = datetime(2026, 11, 3)
FIRST_DAY = date(2026, 8, 18)
LAST_DAY = date(2026, 11, 1)


def open_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Configure the Spark session and open an input folder."""
    return Inputs(configure(spark), folder)


def open_models(spark: SparkSession, folder: str) -> Models:
    """Return the lazy models over an input folder's bronze tables."""
    return Models(open_inputs(spark, folder))


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty warehouse in the shared scratch folder."""
    return Warehouse(configure(spark), new_scratch_path(spark, "warehouse"))
