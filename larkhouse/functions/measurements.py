"""Unit conversion, tiering and binning for classifier scores and sensor values."""

from collections.abc import Collection

from larkhouse.functions.sql import any_of, literal

# Confidence tiers in display order.
HIGH, MEDIUM, LOW = TIERS = ("High", "Medium", "Low")


def confidence_tier(score: str, high: float, medium: float) -> str:
    """Map an unrounded score to its confidence tier. Lower bounds are inclusive."""
    return f"IF({score} >= {literal(high)}, '{HIGH}', IF({score} >= {literal(medium)}, '{MEDIUM}', '{LOW}'))"


def in_tiers(score: str, tiers: Collection[str], high: float, medium: float) -> str:
    """Check whether a score is in any of ``tiers``, using plain comparisons to allow predicate pushdown."""
    below_high = f"{score} < {literal(high)}"
    predicates = {
        HIGH: f"{score} >= {literal(high)}",
        MEDIUM: f"{below_high} AND {score} >= {literal(medium)}",
        LOW: f"{below_high} AND {score} < {literal(medium)}",
    }
    return any_of(predicates[tier] for tier in tiers)


def tier_order(tier: str) -> str:
    """Return a tier's 1-based display order. Unknown values sort last."""
    return f"decode({tier}, '{HIGH}', 1, '{MEDIUM}', 2, 3)"


def celsius_to_fahrenheit(celsius: str) -> str:
    """Convert without rounding. Operation order affects the floating-point result, which checksums depend on."""
    return f"(({celsius}) * 9 / 5 + 32)"


def bin_start(value: str, width: int) -> str:
    """Round a value down to a multiple of ``width``; null on bigint overflow."""
    in_bigint_range = (
        f"{value} >= {literal(-(2.0**63))} AND {value} < {literal(2.0**63)}"
    )
    return f"IF({in_bigint_range}, try_subtract(floor({value}), pmod(floor({value}), {width})), NULL)"


def clamp(value: str, low: object, high: object) -> str:
    """Clamp a value to a range. Null maps to the upper bound."""
    return f"greatest(least({value}, {literal(high)}), {literal(low)})"
