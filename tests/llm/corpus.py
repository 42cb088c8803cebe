"""Small test corpora. All texts, names, numbers and keys in this directory are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from larkhouse.sources.literals import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Syllables and stop words for four synthetic languages.
_LANGUAGES = {
    "en": ("th er an on ing ed ly sh wh ea st", "the of and to is that with"),
    "de": ("sch ein ung keit ach pf tz ü ber ge", "der die das und nicht mit für"),
    "fr": ("eau oi é è aux ment ier elle ç ou", "le les des et une est pour"),
    "es": ("ción ado ñ ll rr os ez í ja ue", "el los las y del por una"),
}
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: int, num_words: int = 80, language: str = "en") -> str:
    """Generate synthetic sentences totalling ``num_words`` words."""
    rng, (syllables, stop_words) = random.Random(seed), map(
        str.split, _LANGUAGES[language]
    )

    def generate_word(index: int) -> str:
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        return (
            word.capitalize()
            if index % 10 == 0
            else word + "." * (index % 10 == 9) + "\n" * (index % 30 == 29)
        )

    return " ".join(map(generate_word, range(num_words)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def random_texts(
    fragments: Sequence[str], count: int, max_fragments: int = 30
) -> list[str]:
    """Generate random texts by concatenating fragments chosen to exercise a pattern's edge cases."""
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMA)


def texts_to_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_docs_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def stored_rows(input_dir: str, table: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()
    ]


LONG_TEXT = generate_prose(0, 60_000)

EDGE_CASE_ROWS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\x0b\x0c"),
    make_document(4, "12 + 34 = 46", None, None),
    make_document(5, "𝔘nicode İ ẞ \x00\x01 😀 <|endoftext|>", "de", "😀"),
    make_document(6, LONG_TEXT),
    *[make_document(7, generate_prose(7))] * 3,
    make_document(7, generate_prose(7), source="wiki"),
    make_document(7, generate_prose(8, language="fr"), "fr"),
    make_document(None, generate_prose(9), source=None),
    make_document(None, generate_prose(10, language="es"), "es"),
    make_document(None, None, None, None),
    make_document(-(2**63), generate_prose(11), source=""),
    make_document(2**63 - 1, generate_prose(11).upper()),
]
