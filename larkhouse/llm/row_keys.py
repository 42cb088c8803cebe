"""Row keys that identify documents without requiring unique ids, so that operators can work on narrow projections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import exprs, quote
from larkhouse.llm.working_names import restore_column_names, prefix_reserved_columns
from larkhouse.operators.frames import with_column, with_columns
from larkhouse.sources.scratch import materialize

# Rows share this key if they have the same id (possibly null) and the same text. Joins on structs are null-safe per field.
ROW_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"

# Maximum number of 64-bit words in a hash bitmap, regardless of corpus size.
_BITMAP_WORDS = 1 << 20


def serialize_metadata(docs: DataFrame) -> str:
    """Return SQL that serializes all columns except ``text`` to one string, so any types can be sorted and hashed."""
    return f"CAST(struct({', '.join(quote(name) for name in docs.columns if name != 'text')}) AS STRING)"


def fetch_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join ``text`` onto the checkpointed ``keys`` by ``row_key``, producing one row per matching row of ``docs``.

    A fixed-size bitmap filters out most non-matching texts before the shuffle. False positives increase as it fills
    up, but the join removes them. A hash join is used to avoid sorting the texts.
    """
    bitmap = (
        _with_bitmap_position(keys, "row_key.text_hash")
        .groupBy("_word")
        .agg(F.bit_or("_bit").alias("_bits"))
    )
    texts = docs.selectExpr(f"{ROW_KEY} AS row_key", "text")
    candidates = (
        _with_bitmap_position(texts, "row_key.text_hash")
        .join(F.broadcast(bitmap), "_word")
        .filter("_bits & _bit != 0")
    )
    return candidates.select(*texts.columns).join(keys.hint("shuffle_hash"), "row_key")


def select_retained_docs(
    docs: DataFrame, decisions: DataFrame, bitmap_words: int = _BITMAP_WORDS
) -> DataFrame:
    """Return one row of ``docs`` per retained key, choosing the row whose metadata sorts first among duplicates.

    ``decisions`` must have ``row_key`` and ``kept`` for every row of ``docs``, with each key kept at most once. Kept
    and dropped keys are recorded in two bitmaps of ``bitmap_words`` words. Rows that match only one bitmap are resolved
    without a shuffle, and the rest by a join. If the dropped-key bitmap is more than half full, it filters out too few
    texts to justify a second scan, so all rows are joined. The result is the same either way.
    """
    docs = prefix_reserved_columns(docs)
    # Match the join key type exactly: even a nullability mismatch would add a cast and shuffle the texts again.
    keyed_docs = docs.withColumn(
        "_row", F.expr(ROW_KEY).cast(decisions.schema["row_key"].dataType)
    )
    decisions = decisions.selectExpr("row_key AS _row", "kept")
    rows, keys = (
        _with_bitmap_position(df, "xxhash64(_row)", bitmap_words)
        for df in (keyed_docs, decisions)
    )
    bitmap_aggs = exprs(
        "bit_or(IF(kept, _bit, 0)) AS _kept", "bit_or(IF(kept, 0, _bit)) AS _dropped"
    )
    bitmaps = materialize(
        keys.groupBy("_word").agg(*bitmap_aggs).filter("_dropped != 0")
    )
    columns = [quote(name) for name in docs.columns]

    (fill_ratio,) = bitmaps.selectExpr(
        f"coalesce(sum(bit_count(_dropped)), 0) / {64 * bitmap_words}"
    ).first()
    if fill_ratio > 0.5:
        return restore_column_names(
            _dedupe_and_join_keys(keyed_docs, decisions.filter("kept")).select(*columns)
        )
    rows, keys = (
        df.join(F.broadcast(bitmaps), "_word", "left")
        for df in (rows, keys.filter("kept"))
    )
    in_both = "_kept & _dropped & _bit != 0"
    joined = _dedupe_and_join_keys(
        rows.filter(in_both).select("_row", *columns), keys.filter(in_both)
    ).select(*columns)
    return restore_column_names(
        rows.filter("coalesce(_dropped, 0) & _bit = 0").select(*columns).union(joined)
    )


def _with_bitmap_position(
    df: DataFrame, hash_expr: str, bitmap_words: int = _BITMAP_WORDS
) -> DataFrame:
    """Add a hash's bitmap word index (``_word``) and its bit mask within that word (``_bit``)."""
    return with_columns(
        df,
        _word=f"pmod({hash_expr} >> 6, {bitmap_words})",
        _bit=f"shiftleft(1L, int({hash_expr} & 63))",
    )


def _dedupe_and_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate by ``_row`` and join to ``keys``. Duplicates are pruned map-side, and both steps share one shuffle."""
    row_number = f"row_number() OVER (PARTITION BY _row ORDER BY {serialize_metadata(df.drop('_row'))})"
    return (
        with_column(df, "_place", row_number)
        .filter("_place = 1")
        .join(keys.select("_row"), "_row")
    )
