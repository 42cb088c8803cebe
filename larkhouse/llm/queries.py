"""Report queries ``f(spark, folder)`` that run each corpus operator on a full table with its production settings.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``pages.parquet`` (page_id, url).
Reports contain hashes instead of texts and token ids, so that two runs can be compared cheaply.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larkhouse.functions.sql import is_in, literal
from larkhouse.llm import credentials, personal_data
from larkhouse.llm.exact_dedup import FingerprintConfig, find_exact_duplicates
from larkhouse.llm.language import fit_language_model, identify_languages
from larkhouse.llm.mixing import MixConfig, plan_mix, assign_cyclic_weights
from larkhouse.llm.packing import pack_pieces
from larkhouse.llm.quality import judge_quality
from larkhouse.llm.sharding import write_shards
from larkhouse.llm.simhash import find_near_duplicates
from larkhouse.llm.texts import TEXT, TEXT_BYTES, lower_ascii
from larkhouse.llm.tokens import tokenize
from larkhouse.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from larkhouse.operators.frames import with_column
from larkhouse.operators.lookups import get_input_size_bytes
from larkhouse.session import configure
from larkhouse.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(volume=1.5, max_copies=2)
FINGERPRINT_CONFIG = FingerprintConfig(fold_case=True)
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
NUM_SHARDS = 8
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Hold out a quarter of the documents to measure accuracy. Rows with a null id go to the training set.
HOLDOUT_CONDITION = "crc32(CAST(string(doc_id) AS BINARY)) % 4 <=> 2"

_ROW_GROUP_BYTES = 128 << 20


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Configure the session and read a table from a corpus folder.

    A single file smaller than one row group would be processed by only one task, so it is repartitioned first.
    """
    df = configure(spark).read.parquet(f"{folder}/{table_name}.parquet")
    is_single_split = (
        get_input_size_bytes(df) < _ROW_GROUP_BYTES and len(df.inputFiles()) == 1
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_single_split else df
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many emails, IP addresses, card and phone numbers it holds, and where all personal data is."""
    spans_df = personal_data.find_personal_data(read_table(spark, folder))
    return _summarize_spans(
        spans_df,
        [recogniser.kind for recogniser in personal_data.STANDALONE_RECOGNISERS],
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credential spans and its counts of secret assignments, access keys and hex keys."""
    spans_df = credentials.find_secrets(read_table(spark, folder))
    return _summarize_spans(spans_df, [rule.kind for rule in credentials.STRONG_RULES])


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document chunk's position in a training sequence and a checksum of its token ids."""
    return build_packing_layout(read_table(spark, folder))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum."""
    checksums = tokenize_into_pieces(docs).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_pieces(checksums, SEQUENCE_TOKENS)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Split documents into token chunks. ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's main statistics, its probability of being high quality, and whether it is retained."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return judge_quality(read_table(spark, folder)).select(
        "doc_id", *stat_columns, "base_failed", "kept", "quality"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count, its source's total and target, and the words it contributes to the mix."""
    docs = read_table(spark, folder)
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG, with_text=False
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL by the rules, falling back to a model trained on labels from hostname keywords."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, fit_url_model(label_by_host_words(pages))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted language and whether it is in the holdout set."""
    predictions = with_languages(read_table(spark, folder))
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score", "family"
    )


def with_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model trained on the documents outside the holdout set."""
    return identify_languages(
        docs,
        fit_language_model(
            docs.filter(f"NOT ({HOLDOUT_CONDITION})").select("text", "lang")
        ),
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shuffled shards with equal row counts, and report each document's shard and slot."""
    return write_shards(
        read_table(spark, folder), new_scratch_path(spark, "shards"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        f"octet_length({TEXT}) + 1L AS size",
        f"crc32({TEXT_BYTES}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size and retained id of each document's exact-duplicate group, ignoring ASCII case."""
    hashed_docs = with_column(
        read_table(spark, folder), "text_sha256", f"sha2({lower_ascii(TEXT)}, 256)"
    )
    duplicates = find_exact_duplicates(
        hashed_docs, FINGERPRINT_CONFIG, carry=["text_sha256"]
    )
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal_texts AS keep_id, count(*) OVER equal_texts AS group_size,
       doc_id = keep_id AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {lower_ascii(TEXT)} AS folded FROM documents) WINDOW equal_texts AS (PARTITION BY folded)"""


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    duplicates = find_near_duplicates(
        read_table(spark, folder), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return duplicates.selectExpr(
        "doc_id",
        "format_string('%016x', fingerprint) AS fingerprint",
        "component_id",
        "kept",
    )


def _summarize_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count and hash the spans of the base kinds, and serialize all spans as ``kind:start:end``."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = (
        f"bigint(size(filter(spans, span -> span.kind = {literal(kind)}))) AS n_{kind}"
        for kind in base_kinds
    )
    base_spans = f"filter(spans, span -> {is_in('span.kind', base_kinds)})"
    digest = f"sha2({serialize_spans(base_spans)}, 256) AS base_sha256"
    return spans_df.selectExpr(
        "doc_id", *counts, digest, f"{serialize_spans('spans')} AS spans"
    )
