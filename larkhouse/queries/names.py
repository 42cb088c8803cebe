"""Taxonomy sync and name resolution for species labels."""

from pyspark.sql import DataFrame, SparkSession

from larkhouse.jobs.taxonomy import sync_taxonomy
from larkhouse.plans import names
from larkhouse.queries.common import open_inputs, open_models
from larkhouse.queries.models import DETECTION_FACTS_SQL, LABEL_NAMES_SQL
from larkhouse.sources.scratch import materialize, new_scratch_path
from larkhouse.sources.taxonomy_json import get_latest_taxonomy


def taxonomy_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest valid taxonomy service response as a CSV lookup table and read it back."""
    return sync_taxonomy(
        open_inputs(spark, folder)["taxonomy_payloads"],
        new_scratch_path(spark, "names"),
    )


# Normalized name pairs per edition. The loaded taxonomy is edition 0; valid responses count from 1, latest first.
TAXONOMY_EDITIONS_SQL = r"""
WITH parsed AS (SELECT *, try_cast(body AS JSON) AS doc FROM taxonomy_payloads),
     usable AS (SELECT row_number() OVER (ORDER BY fetched_at DESC, fetch_id DESC) AS edition, doc FROM parsed
                WHERE json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))),
     entries AS (SELECT edition, entry ->> 'sciName' AS latin, entry ->> 'comName' AS english
                 FROM (SELECT edition, unnest(json_extract(doc, '$[*]')) AS entry FROM usable)
                 UNION ALL SELECT 0, scientific_name, common_name FROM taxonomy)
SELECT edition, lower(regexp_replace(latin, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS scientific_name,
       regexp_replace(english, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS common_name
FROM entries WHERE scientific_name != '' AND common_name != ''"""

LATEST_TAXONOMY_SQL = f"SELECT scientific_name, common_name FROM ({TAXONOMY_EDITIONS_SQL}) WHERE edition = 1"


def name_resolution_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the source of each detected label's common name."""
    models = open_models(spark, folder)
    return names.compute_name_coverage(models.bronze["detections"], models.names)


NAME_COVERAGE_SQL = """
SELECT label_id, l.scientific_name,
       CASE WHEN l.id IS NULL THEN 'unknown_label' WHEN l.scientific_name IS NULL THEN 'unnamed'
            WHEN lower(l.scientific_name) IN (SELECT lower(scientific_name) FROM taxonomy WHERE common_name NOTNULL)
                THEN 'taxonomy'
            WHEN lower(l.scientific_name) IN (SELECT scientific_name FROM species_common_names
                                              WHERE common_name NOTNULL)
                THEN 'name_list'
            ELSE 'fallback' END AS name_source,
       n AS detections
FROM (SELECT label_id, count(*) AS n FROM detections GROUP BY ALL) LEFT JOIN species_labels l ON l.id = label_id"""


def taxonomy_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return detected labels whose display name would change under the latest taxonomy, with detection counts."""
    models = open_models(spark, folder)
    latest_taxonomy_df = materialize(
        get_latest_taxonomy(models.bronze["taxonomy_payloads"])
    )
    return names.find_renamed_labels(
        models.bronze["detections"], models.names, latest_taxonomy_df
    )


RENAMED_LABELS_SQL = f"""
WITH newest AS ({LATEST_TAXONOMY_SQL})
SELECT label_id, was.scientific_name, min(was.common_name) AS old_name, min(will_be.common_name) AS new_name,
       n AS detections
FROM (SELECT label_id, count(*) AS n FROM detections GROUP BY ALL)
JOIN ({LABEL_NAMES_SQL}) was USING (label_id)
JOIN (WITH taxonomy AS (FROM newest) {LABEL_NAMES_SQL}) will_be USING (label_id)
GROUP BY ALL HAVING old_name != new_name"""


def species_synonym_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group synonymous scientific names across taxonomy editions so that a reclassified species is counted once."""
    models = open_models(spark, folder)
    return names.find_synonym_groups(
        models.facts, models.bronze["taxonomy"], models.bronze["taxonomy_payloads"]
    )


SYNONYM_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS (SELECT DISTINCT scientific_name, common_name FROM ({TAXONOMY_EDITIONS_SQL})),
     links AS (SELECT DISTINCT a.scientific_name AS here, b.scientific_name AS there
               FROM pairs a JOIN pairs b USING (common_name)),
     reachable AS (SELECT * FROM links
                   UNION SELECT r.here, l.there FROM reachable r JOIN links l ON l.here = r.there),
     heard AS (SELECT scientific_name AS there, count(*) AS n FROM ({DETECTION_FACTS_SQL}) GROUP BY ALL)
SELECT here AS scientific_name, min(there) AS group_name, count(*) AS group_size,
       coalesce(sum(n), 0)::BIGINT AS group_detections
FROM reachable LEFT JOIN heard USING (there) GROUP BY here"""
