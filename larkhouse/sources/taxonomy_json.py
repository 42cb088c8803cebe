"""Parsing of taxonomy service responses, which are JSON arrays with one object per species."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import evaluate_once
from larkhouse.functions.text import strip_whitespace

_ENVELOPE_SCHEMA = "entries ARRAY<STRUCT<sciName: STRING, comName: STRING>>, complete BOOLEAN, malformed STRING"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'malformed'
)"""


def parse_valid_responses(payloads: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``entries``, dropping responses that are not a well-formed JSON array of objects."""
    # from_json accepts a single object as an array and ignores trailing text after the array.
    # Wrapping the body in an envelope makes both cases parse errors.
    envelope_expr = """concat('{"entries":', body, ',"complete":true}')"""
    parsed_expr = evaluate_once(
        f"from_json({envelope_expr}, '{_ENVELOPE_SCHEMA}', {_STRICT_JSON_OPTIONS})"
    )
    return (
        payloads.filter(f"size(json_object_keys({envelope_expr})) = 2")
        .selectExpr("fetch_id", "fetched_at", f"{parsed_expr} AS parsed")
        .filter(
            "parsed.complete AND parsed.malformed IS NULL AND forall(parsed.entries, entry -> entry IS NOT NULL)"
        )
        .select("fetch_id", "fetched_at", "parsed.entries")
    )


def normalize_name_pairs(names: DataFrame) -> DataFrame:
    """Trim both names, lowercase the scientific name, and drop rows where either is null or empty."""
    return names.selectExpr(
        f"lower({strip_whitespace('scientific_name')}) AS scientific_name",
        f"{strip_whitespace('common_name')} AS common_name",
    ).filter("scientific_name != '' AND common_name != ''")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Explode ``parse_valid_responses`` output into one normalized name pair per entry, keeping duplicates."""
    return normalize_name_pairs(
        responses.select(F.inline("entries")).toDF("scientific_name", "common_name")
    )


def get_latest_taxonomy(payloads: DataFrame) -> DataFrame:
    """Return the name pairs from the latest valid response, or an empty DataFrame if there is none."""
    return flatten_responses(
        parse_valid_responses(payloads)
        .orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
        .limit(1)
    )
