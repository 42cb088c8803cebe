"""Document quality scoring by weak supervision, using only built-in SQL functions.

Each heuristic votes or abstains, a label model estimates its reliability, and a document is kept if it is more likely
good than bad. Unlike requiring every heuristic to pass, this does not reject a good document for one outlier statistic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import is_in, let
from larkhouse.llm.label_model import LabelModel, LabelingRule, fit_label_model
from larkhouse.llm.texts import TEXT, WORD_PATTERN
from larkhouse.operators.frames import with_column, with_columns, with_struct_fields
from larkhouse.sources.scratch import materialize

WINDOW_WORDS = 8

# Documents that are too short or too repetitive are rejected regardless of the votes.
HARD_REJECT_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for with as was on be
    der die das und zu den von mit ist nicht ein eine im für
    le la les de des du et un une est pour en que
    el los las y del por con una se no
""".split()


def _make_ratio_rule(
    name: str, numerator: str, denominator: str, max_good: float, min_bad: float
) -> LabelingRule:
    ratio = f"try_divide({numerator}, {denominator})"
    return LabelingRule(name, f"{ratio} <= {max_good}", f"{ratio} >= {min_bad}")


RULES = (
    _make_ratio_rule("symbols", "n_symbols", "n_words", 0.03, 0.1),
    _make_ratio_rule("odd_characters", "n_odd_chars", "word_chars", 0.04, 0.08),
    _make_ratio_rule("shouting", "n_shouted_words", "n_words", 0.1, 0.4),
    _make_ratio_rule("stuttering", "n_stutters", "n_words", 0.1, 0.25),
    _make_ratio_rule("repeated_passages", "n_repeat_words", "n_words", 0.15, 0.3),
    _make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 0.3, 0.5),
    LabelingRule(
        "function_words",
        "n_function_words > 0.08 * n_words",
        "n_function_words <= 0.03 * n_words",
    ),
    LabelingRule(
        "vocabulary",
        "n_distinct_words > pow(n_words, 0.8)",
        "n_distinct_words < pow(n_words, 0.72)",
    ),
    LabelingRule(
        "word_length",
        "try_divide(word_chars, n_words) BETWEEN 3 AND 10",
        "try_divide(word_chars, n_words) NOT BETWEEN 2 AND 15",
    ),
)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts used by the rules. Each is computed per row, and is 0 for null or empty text.

    ``word_chars`` counts the code points in words. Lines are split on line feeds and counted if they contain a word;
    ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words covered by 8-grams that occur
    more than once in the text, and ``n_stutters`` counts words equal to the previous word.
    """
    count_exprs = {
        "n_words": "size(_words)",
        "word_chars": "length(array_join(_words, ''))",
        "n_symbols": f"regexp_count({TEXT}, '[#*$%&|<>]')",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _count_repeated_ngram_words("_words", WINDOW_WORDS),
        "n_lines": "size(_lines)",
        "n_distinct_words": "size(array_distinct(_words))",
        "n_function_words": f"size(filter(_words, _word -> {is_in('_word', FUNCTION_WORDS)}))",
        "n_stutters": "size(filter(_words, (_word, _at) -> _word = get(_words, _at - 1)))",
        "n_shouted_words": rf"regexp_count({TEXT}, r'\p{{Lu}}\p{{Lu}}+')",
        "n_odd_chars": rf"""regexp_count({TEXT}, r'[^a-zA-Z0-9 .,;:?()\n\r\t"\x27\-\x{{80}}-\x{{10FFFF}}]')""",
    }
    stats_struct = f"struct({', '.join(f'bigint({expr}) AS {name}' for name, expr in count_exprs.items())})"
    lines = rf"filter(split({TEXT}, '\n'), _line -> _line RLIKE {WORD_PATTERN})"
    words = f"regexp_extract_all({TEXT}, {WORD_PATTERN}, 0)"
    return with_struct_fields(
        docs, F.expr(let("_words", words, let("_lines", lines, stats_struct)))
    )


def with_quality_scores(
    text_stats: DataFrame,
    model: LabelModel,
    threshold: float = 0.5,
    hopeless: str = HARD_REJECT_CONDITION,
) -> DataFrame:
    """Add the posterior ``quality``, ``base_failed`` (the hard-reject condition ``hopeless``) and ``kept``."""
    scored = with_columns(
        text_stats, quality=model.posterior_sql(), base_failed=hopeless
    )
    return with_column(scored, "kept", f"NOT base_failed AND quality >= {threshold}")


def judge_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    threshold: float = 0.5,
    hopeless: str = HARD_REJECT_CONDITION,
) -> DataFrame:
    """Fit a label model on all rows and return each row's ``doc_id``, text statistics, quality score and flags.

    Texts are scanned once in full and never shuffled. The threshold is inclusive. Null or empty text has no words and
    is rejected. Duplicate rows each count towards the fit and get the same result; null ids are preserved. Empty input
    returns no rows, and other columns are ignored regardless of name.
    """
    text_stats = materialize(
        with_text_statistics(docs.select("doc_id", "text")).drop("text")
    )
    return with_quality_scores(
        text_stats, fit_label_model(text_stats, rules), threshold, hopeless
    )


def _count_repeated_ngram_words(words: str, ngram_size: int) -> str:
    """Return a SQL expression that counts the words covered by repeated n-grams, in O(n log n) time.

    Most texts have no duplicate n-gram hashes and short-circuit to 0. Otherwise, the n-grams are sorted so that
    duplicates are adjacent, and then compared word by word.
    """
    ngram = f"slice({words}, _at + 1, {ngram_size})"
    hashes = f"transform(sequence(0, size({words}) - {ngram_size}), _at -> xxhash64({ngram}))"
    sorted_ngrams = f"sort_array(transform(_hashes, (_hash, _at) -> struct(_hash, {ngram} AS words, _at AS start)))"
    is_duplicate = "_one.words = get(_sorted, _at - 1).words OR _one.words = get(_sorted, _at + 1).words"
    starts = let(
        "_sorted",
        sorted_ngrams,
        f"sort_array(filter(_sorted, (_one, _at) -> {is_duplicate}).start)",
    )
    newly_covered = f"transform(_starts, (_start, _at) -> least({ngram_size}, _start - get(_starts, _at - 1)))"
    covered = let(
        "_starts", starts, f"aggregate({newly_covered}, 0, (_sum, _new) -> _sum + _new)"
    )
    count_expr = let(
        "_hashes",
        hashes,
        f"IF(size(array_distinct(_hashes)) = size(_hashes), 0, {covered})",
    )
    return f"IF(size({words}) > {ngram_size}, {count_expr}, 0)"
