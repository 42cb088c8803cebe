"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. Its output is materialized as Parquet in the shared
directory, so losing an executor recomputes at most part of one stage. All stages except the last return exactly the
five columns of ``documents``. Every stage accepts null ids, duplicate ids and empty input.
"""

import argparse
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from larkhouse.llm import queries
from larkhouse.llm.exact_dedup import drop_exact_duplicates
from larkhouse.llm.language import HAS_LETTER, UNDETERMINED
from larkhouse.llm.mixing import mix_sources, assign_cyclic_weights
from larkhouse.llm.packing import build_sequences, pack_pieces
from larkhouse.llm.simhash import drop_near_duplicates
from larkhouse.session import build_session, configure
from larkhouse.sources.scratch import materialize, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Keep a document if its predicted language has a probability of at least 50%.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with null text, no letters or a low-confidence language prediction.

    The model is trained on the documents' own labels. If there are no labels, every text containing a letter is kept.
    """
    condition = (
        f"IF(lang_pred = '{UNDETERMINED}', {HAS_LETTER}, score >= {MIN_LANGUAGE_SCORE})"
    )
    return (
        queries.with_languages(_select_document_columns(spark, docs))
        .filter(condition)
        .select(*COLUMNS)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(
        _select_document_columns(spark, docs), queries.FINGERPRINT_CONFIG
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        _select_document_columns(spark, docs),
        queries.SHINGLE_WORDS,
        queries.MAX_HAMMING_DISTANCE,
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Repeated documents keep their id, and null is a separate source."""
    docs = _select_document_columns(spark, docs)
    return mix_sources(
        docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS), queries.MIX_CONFIG
    ).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's position in a training sequence. Duplicates are packed too; null text yields only EOS."""
    return queries.build_packing_layout(_select_document_columns(spark, docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's output."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_sequences(
    spark: SparkSession, sf_dir: str, output_path: str, pad_id: int = 0
) -> None:
    """Write token id sequences, packed as in ``run``, to a new directory and clean up scratch files."""
    with scratch_scope(spark):
        pieces = pack_pieces(
            queries.tokenize_into_pieces(_apply_stages(STAGES[:-1], spark, sf_dir)),
            queries.SEQUENCE_TOKENS,
        )
        build_sequences(pieces, pad_id, queries.SEQUENCE_TOKENS).write.parquet(
            output_path
        )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the training sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="id that fills a sequence up"
    )
    args = parser.parse_args()
    with build_session() as spark:
        write_sequences(spark, args.corpus, args.output, args.pad_id)


def _apply_stages(
    stages: Iterable[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = queries.read_table(spark, sf_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure(spark)
    return docs.select(*COLUMNS)


if __name__ == "__main__":
    main()
