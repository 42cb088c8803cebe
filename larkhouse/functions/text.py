"""Species name normalization and string formatting for the dashboard."""

from larkhouse.functions.sql import literal

# Display formats for the headline tile, the visitor log and the status page.
TILE_TIME_FORMAT = "MMM d, h:mm a"
LOG_TIME_FORMAT = "yyyy-MM-dd hh:mm:ss a"
STATUS_TIME_FORMAT = "yyyy-MM-dd HH:mm"

# New-species alert template; takes the common name and the score as a percentage.
_ALERT_TEMPLATE = "🚨 New visitor! A %s was just detected with %.1f%% confidence."

# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)


def normalize_name(name: str) -> str:
    """Lowercase a name and trim surrounding spaces. Tabs and underscores are preserved."""
    return f"trim(lower({name}))"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace, including line breaks and non-breaking spaces."""
    return f"regexp_replace({text}, {literal(_OUTER_WHITESPACE_PATTERN)}, '')"


def title_case(name: str) -> str:
    """Replace underscores with spaces, then uppercase each word's first character and lowercase the rest."""
    capitalised = "upper(left(word, 1)) || lower(substr(word, 2))"
    return f"array_join(transform(split({name}, '[_ ]'), word -> {capitalised}), ' ')"


def format_time(timestamp: str, pattern: str) -> str:
    """Format a timestamp using one of the display formats."""
    return f"date_format({timestamp}, {literal(pattern)})"


def hour_label(hour: str) -> str:
    """Zero-pad an hour of the day to two digits so that labels sort chronologically."""
    return f"lpad(CAST({hour} AS string), 2, '0')"


def format_count(count: str) -> str:
    """Format a count with commas as thousands separators."""
    return f"format_number({count}, 0)"


def alert_message(name: str, score: str) -> str:
    """Format the new-species alert; null if the name or the score is null."""
    message = (
        f"format_string({literal(_ALERT_TEMPLATE)}, {name}, round(({score}) * 100, 1))"
    )
    return f"IF({name} IS NULL OR {score} IS NULL, NULL, {message})"
