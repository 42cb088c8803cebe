"""Sync the primary name list from the taxonomy service's responses."""

import logging

from pyspark.sql import DataFrame, SparkSession

from larkhouse.errors import EmptySourceError
from larkhouse.schemas import NAME_LIST
from larkhouse.sources.csv_files import CsvTable
from larkhouse.sources.tables import require_non_empty
from larkhouse.sources.taxonomy_json import get_latest_taxonomy

log = logging.getLogger(__name__)


def taxonomy_csv(spark: SparkSession, folder: str) -> CsvTable:
    """Return the CSV name list that ``sync_taxonomy`` maintains under ``folder``."""
    return CsvTable(spark, f"{folder}/taxonomy_csv", NAME_LIST)


def sync_taxonomy(payloads: DataFrame, folder: str) -> DataFrame:
    """Overwrite the CSV name list with the latest valid response and return it. Failed fetches leave it unchanged."""
    table = taxonomy_csv(payloads.sparkSession, folder)
    try:
        return table.replace(
            get_latest_taxonomy(payloads),
            audit=lambda df: require_non_empty(df, "the newest response"),
        )
    except EmptySourceError:
        log.warning("no usable taxonomy response; %s stays as it is", table.path)
        return table.read()
