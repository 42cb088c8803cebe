"""Detect secrets by linking nearby credential parts.

A usable credential has several parts: an identifier, a secret and an endpoint. Strong parts can be identified by their
pattern alone. Weak parts, such as a username, host or high-entropy token, are harmless in isolation. Tasks extract
both kinds, and an interval join then keeps the weak parts that have a complementary part nearby.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import exprs
from larkhouse.llm.texts import map_texts
from larkhouse.sources.scratch import materialize

_PARTS_TYPE = "array<struct<start bigint, rank int, end bigint, kind string, role string, weak boolean, scope int>>"

# A scope ends at a blank line, at a YAML document separator or before an INI section header.
_SCOPE_END = re.compile(r"\n(?=[ \t\r]*\n|---|\[[^\[\]\n]+\][ \t\r]*\n)")
_ASSIGNMENT_OPERATOR = r"""["']? *+[:=] *+["']?"""
_MIN_ENTROPY_BITS = 3.8


class CredentialRule(NamedTuple):
    """Detection rule for one kind of credential part: the leftmost matches of ``pattern`` that satisfy ``accepts``.

    The span is the named group ``part`` if present, otherwise the whole match. Every match must contain one of the
    substrings in ``needs``, a prefilter that skips the regex search for most texts.
    """

    kind: str
    role: str
    weak: bool
    pattern: str
    needs: Sequence[str] = ("",)
    accepts: Callable[[re.Match], bool] = bool


def _has_high_entropy(found: re.Match) -> bool:
    token = found[0]
    if not all(
        re.search(char_class, token) for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    ):
        return False
    probabilities = [count / len(token) for count in Counter(token).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS


def _build_assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"(?ai)(?<![a-z0-9])(?:{key_pattern}){_ASSIGNMENT_OPERATOR}{value_pattern}"


STRONG_RULES = (
    CredentialRule(
        "assign",
        "secret",
        False,
        rf"(?ai)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        needs=":=",
        accepts=lambda found: len(found[1]) >= 6,
    ),
    CredentialRule("access", "identifier", False, r"AKIA[A-Z0-9]{16,}"),
    CredentialRule("hex", "secret", False, r"[0-9a-f][0-9a-f]{23,}"),
)

WEAK_RULES = (
    CredentialRule(
        "user",
        "identifier",
        True,
        _build_assignment_pattern(
            "user(?:_?name| id)?|login|uid|client_?id", r"[\w.@+-]+"
        ),
        ":=",
    ),
    CredentialRule(
        "url_user",
        "identifier",
        True,
        r"://(?P<part>[^\s/?#@:]++):[^\s/?#@]++@",
        ["://"],
    ),
    CredentialRule(
        "loose_assign",
        "secret",
        True,
        _build_assignment_pattern(
            "pwd?|pass(?:word|wd|phrase)?|(?:secret|access|account)_?key",
            r"""[^\s"';,&]{3,}""",
        ),
        needs=":=",
    ),
    CredentialRule(
        "url_password",
        "secret",
        True,
        r"://[^\s/?#@:]*+:(?P<part>[^\s/?#@]++)@",
        ["://"],
    ),
    CredentialRule(
        "random_word",
        "secret",
        True,
        r"(?a)(?<![\w+/.-])[\w+/-]{20,}={0,2}",
        "0123456789",
        _has_high_entropy,
    ),
    CredentialRule(
        "url_host",
        "endpoint",
        True,
        r"://(?:[^\s/?#@]++@)?(?P<part>[\w.-]+(?::[0-9]+)?)",
        ["://"],
    ),
    CredentialRule(
        "host",
        "endpoint",
        True,
        _build_assignment_pattern(
            "host(?:name)?|server|endpoint", r"[\w.-]++(?!://)(?::[0-9]+)?"
        ),
        ":=",
    ),
)

CREDENTIAL_RULES = STRONG_RULES + WEAK_RULES


def list_parts(
    data: bytes, rules: Sequence[CredentialRule] = CREDENTIAL_RULES
) -> list[tuple]:
    """Return a text's candidate credential parts, sorted by start offset, each with its scope index.

    Weak parts contained in a strong part are redundant and are dropped.
    """
    text = data.decode(errors="replace")
    candidates = sorted(
        (match.start(match.lastgroup or 0), rule_index, match.end(match.lastgroup or 0))
        for rule_index, rule in enumerate(rules)
        if any(substring in text for substring in rule.needs)
        for match in filter(rule.accepts, re.finditer(rule.pattern, text))
    )
    scope_ends = (
        [boundary.start() for boundary in _SCOPE_END.finditer(text)]
        if candidates
        else []
    )
    parts, max_strong_end = [], 0
    for start, rule_index, end in candidates:
        rule = rules[rule_index]
        if not rule.weak:
            max_strong_end = max(max_strong_end, end)
        elif end <= max_strong_end:
            continue
        parts.append(
            (
                start,
                rule_index,
                end,
                rule.kind,
                rule.role,
                rule.weak,
                bisect_right(scope_ends, start),
            )
        )
    return parts


def find_secrets(
    docs: DataFrame,
    reach: int = 300,
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: the ``kind``, ``start``, ``end`` and ``role`` of its findings.

    Strong parts are always reported. A weak secret is reported if an identifier or endpoint occurs in the same scope
    within ``reach`` characters; a weak identifier or endpoint likewise requires a nearby secret. Spans are half-open
    code point ranges, ordered by start and then by rule. Null or empty text has no spans. Parts are linked only
    within a row, even when IDs are null or duplicated. Long texts are scanned in full, empty input produces empty
    output, and other columns are ignored regardless of name.
    """
    extracted = docs.select(
        "doc_id",
        map_texts(partial(list_parts, rules=rules), _PARTS_TYPE).alias("parts"),
    )
    extracted = materialize(
        extracted.withColumn("serial", F.monotonically_increasing_id())
    )
    # Only the few documents with a weak part are shuffled.
    has_weak_part = F.expr("exists(parts, part -> part.weak)")
    ambiguous_docs = extracted.filter(has_weak_part)
    linked_parts = _match_weak_parts(
        ambiguous_docs.selectExpr("serial", "explode(parts) AS part"), reach
    )
    resolved_docs = ambiguous_docs.join(linked_parts, "serial", "left").selectExpr(
        "doc_id",
        "sort_array(concat(filter(parts, part -> NOT part.weak), coalesce(linked, array()))) AS parts",
    )
    spans_expr = "transform(parts, part -> struct(part.kind, part.start, part.end, part.role)) AS spans"
    return (
        extracted.filter(~has_weak_part)
        .drop("serial")
        .unionByName(resolved_docs)
        .selectExpr("doc_id", spans_expr)
    )


def _match_weak_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Interval-join weak parts to complementary parts and return the matched weak parts per ``serial``.

    Offsets are grouped into bins no wider than ``reach``, so a bin's minimum start and maximum end determine whether
    any of its parts is in range. Each weak part joins one row per bin, avoiding a quadratic join on dense texts.
    """
    bin_width = max(reach, 1)

    def explode_bins(df: DataFrame, margin: int, secret_expr: str) -> DataFrame:
        bins_expr = f"sequence((part.start - {margin}) DIV {bin_width}, (part.end + {margin}) DIV {bin_width})"
        return df.selectExpr(
            "*",
            "part.scope",
            f"{secret_expr} AS secret",
            f"explode({bins_expr}) AS cell",
        )

    join_keys = ["serial", "scope", "secret", "cell"]
    binned_parts = explode_bins(parts, 0, "part.role = 'secret'")
    bin_bounds = binned_parts.groupBy(*join_keys).agg(
        *exprs("min(part.start) AS low", "max(part.end) AS high")
    )
    binned_weak_parts = explode_bins(
        parts.filter("part.weak"), reach, "part.role != 'secret'"
    )
    matched = binned_weak_parts.join(bin_bounds, join_keys).filter(
        f"low <= part.end + {reach} AND high >= part.start - {reach}"
    )
    return matched.groupBy("serial").agg(F.collect_set("part").alias("linked"))
