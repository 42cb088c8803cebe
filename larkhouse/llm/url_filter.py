"""Filter URLs with manually curated rules, falling back to gradient-boosted trees on lexical features.

The trees are trained with MLlib on a bounded sample and then compiled to one SQL expression. Classifying any number of
URLs is therefore a single projection of built-in functions, with no shuffle.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import is_in, let, literal
from larkhouse.llm.texts import lower_ascii
from larkhouse.llm.working_names import restore_column_names, prefix_reserved_columns
from larkhouse.operators.frames import with_column, with_struct_fields
from larkhouse.sources.scratch import materialize

# Hostname keywords that indicate gambling, pharmacy spam, adult content, advertising or link farming.
BLOCKED_HOST_WORDS = """
    bet bets betting casino jackpot poker slots
    pills viagra
    adult escort porn xxx
    ads adserver banners tracker
    backlinks spam warez
""".split()

_COMMON_TLDS = ("com", "edu", "gov", "net", "org")
_URL = "coalesce(url, '')"
_HOST_AND_PATH = literal("://([^/?#]*)([^?#]*)")
_QUERY = f"regexp_extract({_URL}, '^[^?#]*[?]([^#]*)')"
_TLD = "substring_index(substring_index(host, '.', -1), ':', 1)"
_EXAMPLES_PER_TASK = 25_000


def _count_matches(text_expr: str, pattern: str) -> str:
    return f"regexp_count({text_expr}, {literal(pattern)})"


def _match_ratio(text_expr: str, pattern: str) -> str:
    return f"{_count_matches(text_expr, pattern)} / greatest(length({text_expr}), 1)"


def _entropy(text_expr: str) -> str:
    """Return SQL for the Shannon entropy in bits per character, using run lengths of the sorted characters as counts."""
    run_ends = "array_compact(transform(_chars, (_char, _at) -> IF(_char <=> get(_chars, _at + 1), NULL, _at + 1)))"
    probabilities = "transform(_ends, (_end, _at) -> (_end - coalesce(get(_ends, _at - 1), 0)) / size(_chars))"
    entropy = f"aggregate({probabilities}, 0D, (_bits, _share) -> _bits - _share * log2(_share))"
    return let(
        "_chars", f"sort_array(split({text_expr}, ''))", let("_ends", run_ends, entropy)
    )


FEATURES = {
    "url_length": f"length({_URL})",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": _count_matches("host", "[^.]+"),
    "path_depth": _count_matches("path", "[^/]+"),
    "url_digit_ratio": _match_ratio(_URL, "[0-9]"),
    "host_digit_ratio": _match_ratio("host", "[0-9]"),
    "host_hyphens": _count_matches("host", "-"),
    "host_oddities": _count_matches("host", "[^a-z0-9.-]"),
    "escapes": _count_matches(_URL, "%[0-9A-Fa-f]{2}"),
    "url_entropy": _entropy(_URL),
    "host_entropy": _entropy("host"),
    "parameters": _count_matches(_QUERY, "[^&]+"),
    "query_length": f"length({_QUERY})",
    "suffix_length": f"length({_TLD})",
    "suffix_is_established": f"int({is_in(_TLD, _COMMON_TLDS)})",
    "extension_length": "length(regexp_extract(path, '[.]([^./]*+)$'))",
}


class UrlRule(NamedTuple):
    """An allow or block rule that matches a host and its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees compiled to a SQL ``margin`` expression over ``_features``, with the block rate of each TLD."""

    margin: str
    suffix_block_rates: dict[str, float]
    block_rate: float

    def features(self) -> str:
        """Return SQL for the feature array: the lexical features followed by the block rate of the host's TLD."""
        map_entries = ", ".join(
            f"{literal(tld)}, {literal(rate)}"
            for tld, rate in self.suffix_block_rates.items()
        )
        tld_rate = (
            f"try_element_at(map({map_entries}), {_TLD})" if map_entries else "NULL"
        )
        feature_exprs = [
            *FEATURES.values(),
            f"coalesce({tld_rate}, {literal(self.block_rate)})",
        ]
        return f"array({', '.join(f'double({expr})' for expr in feature_exprs)})"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (ASCII-lowercased) and ``path`` columns. Both are empty if it has no ``://``."""
    host, path = (
        f"regexp_extract({_URL}, {_HOST_AND_PATH}, {group})" for group in (1, 2)
    )
    return with_struct_fields(
        pages, F.expr(f"struct({lower_ascii(host)} AS host, {path} AS path)")
    )


def label_by_host_words(
    pages: DataFrame, keywords: Iterable[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Return ``url`` and a weak ``blocked`` label from hostname keywords, for use when no labelled data exists."""
    label_expr = f"exists(split(host, '[^a-z]+'), _word -> {is_in('_word', keywords)}) AS blocked"
    return (
        with_host_and_path(pages.select("url"))
        .filter("host != ''")
        .selectExpr("url", label_expr)
    )


def fit_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 100_000,
    num_trees: int = 15,
    max_depth: int = 3,
    max_tlds: int = 200,
    seed: int = 42,
) -> UrlModel:
    """Train a model on ``url`` and the boolean ``blocked`` label, dropping duplicates and rows with a null in either.

    The trees are trained on at most ``max_examples`` URLs, those with the smallest hashes. Block rates for the
    ``max_tlds`` most frequent TLDs are computed before sampling. With no examples, the model blocks nothing.
    """
    distinct_urls = materialize(
        labelled_urls.select("url", "blocked").dropna().distinct()
    )
    num_urls, num_blocked = distinct_urls.selectExpr(
        "count(*)", "count_if(blocked)"
    ).first()
    if not num_urls:
        return UrlModel(literal(float("-inf")), {}, 0.0)
    # Smooth each TLD's rate towards the global rate with 20 pseudo-counts, to limit target leakage for rare TLDs.
    rate = F.expr(
        f"(count_if(blocked) + {literal(20 * num_blocked / num_urls)}) / (count(*) + 20) AS rate"
    )
    tld_stats = (
        with_host_and_path(distinct_urls)
        .groupBy(F.expr(f"{_TLD} AS suffix"))
        .agg(rate, F.count("*").alias("urls"))
    )
    tld_rates = dict(
        tld_stats.orderBy(F.desc("urls"), "suffix")
        .select("suffix", "rate")
        .take(max_tlds)
    )
    untrained_model = UrlModel("", tld_rates, num_blocked / num_urls)

    # Pre-filter by hash to about twice the sample size, to bound the input of the single task that applies the limit.
    hashed_urls = with_column(
        distinct_urls, "draw", f"xxhash64({seed}, url) / pow(2, 64) + 0.5"
    )
    candidates = hashed_urls.filter(
        f"draw <= {literal(2 * (max_examples + 10) / num_urls)}"
    )
    sample = materialize(
        candidates.orderBy("draw", "url", "blocked").limit(max_examples)
    )
    num_partitions = min(num_urls, max_examples) // _EXAMPLES_PER_TASK + 1
    examples = with_host_and_path(
        sample.repartition(num_partitions).sortWithinPartitions("url", "blocked")
    ).select(
        array_to_vector(F.expr(untrained_model.features())).alias("features"),
        F.expr("double(blocked) AS label"),
    )
    gbt_model = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    ).fit(examples)
    weighted_trees = zip(gbt_model.treeWeights, gbt_model.trees, strict=True)
    margin = " + ".join(
        f"{literal(weight)} * {_tree_to_sql(tree._java_obj.rootNode())}"
        for weight, tree in weighted_trees
    )
    return UrlModel(margin, tld_rates, untrained_model.block_rate)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` if any, the model's ``block_probability``, and the ``verdict``.

    The longest matching rule applies, with ties broken by rule order. If none matches, a URL is blocked when its
    probability exceeds the threshold. A null URL is scored as an empty string. Rows are classified independently,
    regardless of id or length, so duplicate rows get the same verdict and empty input returns no rows. Input
    columns with the same name as an output column are replaced.
    """
    pages = prefix_reserved_columns(pages)
    when_clauses = [
        f"WHEN endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}) "
        f"THEN struct({literal(rule.host + rule.path)} AS rule, {literal(rule.verdict)} AS verdict)"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    no_match = "struct(string(NULL) AS rule, string(NULL) AS verdict)"
    with_rules = with_struct_fields(
        with_host_and_path(pages),
        F.expr(f"CASE {' '.join(when_clauses)} WHEN true THEN {no_match} END"),
    )
    with_features = with_struct_fields(
        with_rules, F.expr(f"struct({model.features()} AS _features)")
    )
    scored = with_column(
        with_features, "block_probability", f"1 / (1 + exp(-2 * ({model.margin})))"
    ).drop("_features")
    verdict = (
        f"coalesce(verdict, IF(block_probability > {threshold}, 'block', 'allow'))"
    )
    return restore_column_names(with_column(scored, "verdict", verdict))


def _tree_to_sql(node: JavaObject) -> str:
    """Compile a fitted tree to nested SQL ``IF`` expressions. MLlib exposes tree nodes only through the JVM."""
    if not node.numDescendants():
        return literal(node.prediction())
    split = node.split()
    left = _tree_to_sql(node.leftChild())
    right = _tree_to_sql(node.rightChild())
    return f"IF(_features[{split.featureIndex()}] <= {literal(split.threshold())}, {left}, {right})"
