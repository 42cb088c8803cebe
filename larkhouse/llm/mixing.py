"""Mixing sources to target weights by Pareto order sampling (Rosén, "On sampling with probability proportional to
size", 1997).

A source's target is met in two steps. First, the source is replicated in full as many times as the target allows. The
remainder is then sampled, with inclusion probabilities that sum to the sample size n. Documents are ranked by the odds
of a uniform draw divided by their odds of inclusion, and the first n are selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import exprs, literal
from larkhouse.llm.texts import TEXT, WORD_PATTERN
from larkhouse.llm.working_names import restore_column_names, prefix_reserved_columns
from larkhouse.operators.frames import with_column, with_columns, with_struct_fields
from larkhouse.operators.lookups import is_small
from larkhouse.operators.ranking import number_rows
from larkhouse.operators.skew import join_salted
from larkhouse.sources.scratch import materialize

# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY_EXPR = "struct(source) AS _source"
_SAMPLING_COLUMNS = ("_source", "size", "_draw")


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a mix.

    The mix has ``volume`` times the corpus word count, with at most ``max_copies`` copies of any document. A document's
    probability of an extra copy beyond its source's full copies is proportional to ``size ** size_exponent``. At 1,
    long documents are always selected and the target is met most closely; at 0, sampling is uniform.

    The sample of a source with few documents can be far off target. If the relative error would exceed
    ``tolerance``, the sample is extended or truncated in rank order until it is within tolerance.
    """

    volume: float = 1.0
    max_copies: int = 2
    size_exponent: float = 1.0
    tolerance: float = 0.005
    seed: int = 42


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return each ``source`` with a ``weight`` assigned round-robin from ``cycle``, in code point order, nulls last."""
    ranked_sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weights = ", ".join(literal(float(weight)) for weight in cycle)
    return ranked_sources.selectExpr(
        "source", f"array({weights})[(place - 1) % {len(cycle)}] AS weight"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    with_text: bool = True,
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size``, that source's ``target``, and its ``copies``.

    ``weights`` has columns ``source`` and ``weight``. Null is a valid source, and sources without a positive weight get
    no copies. A source's shortfall is redistributed to the others by weight. Each source is off target by at most the
    tolerance plus half a document. A text that is null or has no words has size 0 and gets only the full copies.

    Random draws are hashes of id and text, so results are deterministic under any partitioning. Duplicate rows tie and
    are sampled together as one long document. Null ids are allowed, empty input returns no rows, and existing columns
    with the output names are overwritten. Texts are scanned twice in full, and shuffled only if there are too many
    sources to broadcast. With ``with_text=False``, ``text`` is dropped from the output and scanned only once.
    """
    docs = prefix_reserved_columns(docs)
    draw = f"(shiftrightunsigned(xxhash64({config.seed}, doc_id, text), 12) + 0.5D) / {1 << 52} AS _draw"
    sized_docs = with_struct_fields(
        docs,
        F.expr(
            f"struct({_SOURCE_KEY_EXPR}, bigint(regexp_count({TEXT}, {WORD_PATTERN})) AS size, {draw})"
        ),
    )
    materialized = materialize(
        sized_docs.select(*_SAMPLING_COLUMNS) if with_text else sized_docs.drop("text")
    )
    doc_sizes = materialized.select(*_SAMPLING_COLUMNS)
    sources = _with_cutoffs(
        _with_scales(
            _compute_source_targets(doc_sizes, weights, config), doc_sizes, config
        ),
        doc_sizes,
        config,
    )
    ranked = _with_sampling_rank(
        sized_docs if with_text else materialized, sources, config
    )
    planned = with_column(
        ranked,
        "copies",
        "int(_whole) + int(_chance >= 1 OR _rank < coalesce(_cutoff, 1))",
    )
    return restore_column_names(
        planned.drop(*(name for name in planned.columns if name.startswith("_")))
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Explode each row of ``plan_mix`` into one row per copy, with a 1-based ``copy`` number."""
    copy_numbers = "explode(IF(copies > 0, sequence(1, copies), NULL))"
    return with_column(plan_mix(docs, weights, config), "copy", copy_numbers)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's size and target, split into full copies (``_whole``) and words to sample (``_rest``)."""
    totals = doc_sizes.groupBy("_source").agg(
        *exprs("sum(size) AS source_size", "ceil(sqrt(count(*))) AS _cells")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(F.expr(_SOURCE_KEY_EXPR))
        .agg(F.expr("double(sum(weight)) AS _weight"))
    )
    sources = materialize(
        totals.join(source_weights, "_source", "left").fillna(0.0, "_weight")
    )
    capacity = f"double(source_size * {config.max_copies})"

    # Solve for words per unit of weight. Each iteration redistributes the shortfall of sources that are at capacity.
    words_per_weight, previous_count = 0.0, None
    while True:
        has_capacity = (
            f"_weight > 0 AND _weight * {literal(words_per_weight)} < {capacity}"
        )
        uncapped_count, uncapped_weight, remaining_words = sources.selectExpr(
            f"count_if({has_capacity})",
            f"sum(IF({has_capacity}, _weight, 0))",
            f"sum(source_size) * {literal(float(config.volume))} - sum(IF({has_capacity} OR _weight = 0, 0, {capacity}))",
        ).first()
        if uncapped_count in (0, previous_count):
            break
        words_per_weight = remaining_words / uncapped_weight
        previous_count = uncapped_count

    targets = with_column(
        sources, "target", f"least(_weight * {literal(words_per_weight)}, {capacity})"
    )
    full_copies = "coalesce(floor(try_divide(target, source_size)), 0)"
    return with_columns(
        targets, _whole=full_copies, _rest=f"target - {full_copies} * source_size"
    )


def _with_scales(
    sources: DataFrame, doc_sizes: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``_scale``, the inclusion probability factor that gives a source's sample ``_rest`` words in expectation.

    Probabilities are capped at 1. Assuming all documents above a given size are selected gives a lower bound on the
    scale, and the largest such bound is exact. The window has one row per size, so the longest document bounds it.
    """
    histogram = (
        doc_sizes.filter("size > 0")
        .groupBy("_source", "size")
        .agg(F.sum("size").alias("words"))
    )
    cumulative_window = "OVER (PARTITION BY _source ORDER BY size)"
    remaining_words = f"_rest - source_size + sum(words) {cumulative_window}"
    lower_bound = f"({remaining_words}) / sum(words * {_size_weight_expr(config)}) {cumulative_window}"
    bounds = with_column(histogram.join(sources, "_source"), "bound", lower_bound)
    return materialize(
        sources.join(
            bounds.groupBy("_source").agg(F.max("bound").alias("_scale")),
            "_source",
            "left",
        )
    )


def _with_cutoffs(
    sources: DataFrame, doc_sizes: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``_cutoff``, the rank at which a source reaches its sample size, clamped to meet its word count bounds.

    To avoid sorting a whole source, its n documents are bucketed by rank into sqrt(n) buckets. Only a bucket in which a
    threshold is crossed, about sqrt(n) documents, is sorted. Documents with probability 1 precede all buckets.
    """
    ranked = _with_sampling_rank(doc_sizes, sources, config).filter("_chance > 0")
    ranked = with_column(ranked, "cell", "IF(_chance >= 1, -1, floor(_rank * _cells))")
    totals = exprs(
        "count(*) AS documents",
        "sum(size) AS words",
        "sum(_chance :: DECIMAL(20, 12)) AS chances",
    )
    buckets = ranked.groupBy("_source", "target", "_rest", "cell").agg(*totals)
    buckets = with_column(
        buckets,
        "sample_size",
        "double(round(sum(chances) OVER (PARTITION BY _source)))",
    )
    max_error = f"target * {literal(float(config.tolerance))}"
    thresholds = f"'size', sample_size, documents, 'least', _rest - {max_error}, words, 'most', _rest + {max_error}, words"
    buckets = buckets.selectExpr(
        "_source", "cell", f"stack(3, {thresholds}) AS (goal, wanted, held)"
    )
    buckets = with_column(
        buckets,
        "room",
        "wanted + held - sum(held) OVER (PARTITION BY _source, goal ORDER BY cell)",
    )
    cutoff_buckets = (
        buckets.filter("room < held")
        .groupBy("_source", "goal")
        .agg(F.expr("min(struct(cell, room, goal)) AS last"))
    )
    cutoff_buckets = materialize(
        cutoff_buckets.groupBy("_source").agg(F.collect_list("last").alias("ends"))
    )

    candidates = _join_source_stats(ranked, cutoff_buckets).selectExpr(
        "*", "explode(filter(ends, last -> last.cell = cell)) AS last"
    )
    amount = F.expr("sum(IF(last.goal = 'size', 1, size)) AS amount")
    candidates = candidates.groupBy("_source", "_cells", "cell", "last", "_rank").agg(
        amount
    )
    exceeds_threshold = "sum(amount) OVER (PARTITION BY _source, last.goal ORDER BY _rank) - amount / 2 > last.room"
    candidate_cutoffs = with_column(
        candidates, "cutoff", f"IF({exceeds_threshold}, _rank, (cell + 1) / _cells)"
    )
    size_cutoff, min_cutoff, max_cutoff = (
        f"min(IF(last.goal = '{goal}', cutoff, 1))"
        for goal in ("size", "least", "most")
    )
    cutoffs = candidate_cutoffs.groupBy("_source").agg(
        F.expr(f"greatest({min_cutoff}, least({size_cutoff}, {max_cutoff})) AS _cutoff")
    )
    return materialize(sources.join(cutoffs, "_source", "left"))


def _with_sampling_rank(
    df: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the source's columns, the inclusion probability ``_chance``, and ``_rank`` = q / (1 + q) for odds ratio q."""
    probabilities = with_column(
        _join_source_stats(df, sources),
        "_chance",
        f"least(1D, coalesce(_scale * {_size_weight_expr(config)}, 0))",
    )
    odds_ratio = "(_draw / (1 - _draw)) / (_chance / (1 - _chance))"
    return with_column(
        probabilities,
        "_rank",
        f"IF(_chance > 0 AND _chance < 1, 1 - 1 / (1 + {odds_ratio}), 1 - _chance)",
    )


def _size_weight_expr(config: MixConfig) -> str:
    return f"pow(size, {literal(float(config.size_exponent))})"


def _join_source_stats(df: DataFrame, sources: DataFrame) -> DataFrame:
    df = df.drop(*(name for name in sources.columns if name != "_source"))
    if is_small(sources):
        return df.join(F.broadcast(sources), "_source", "left")
    return join_salted(df, sources, "_source", "_draw")
