"""Text utilities shared by the corpus operators: word boundaries and byte-level text processing."""

import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from larkhouse.functions.sql import literal

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
TEXT = "coalesce(text, '')"
TEXT_BYTES = f"CAST({TEXT} AS BINARY)"

_WHITESPACE = re.compile(rb"\s")
_BLOCK_BYTES = 1 << 18


def lower_ascii(text_expr: str) -> str:
    """Return a SQL expression that lowercases ASCII letters only."""
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def map_texts(func: Callable[[bytes], object], return_type: str) -> Column:
    """Apply a function to the UTF-8 bytes of each row's ``text``, one Arrow batch at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in texts.to_pylist()], arrow_type)

    return map_batch(F.expr(TEXT_BYTES))


def iter_text_blocks(text: bytes, block_bytes: int = _BLOCK_BYTES) -> Iterator[bytes]:
    """Split a text at word boundaries into blocks of about ``block_bytes`` bytes, to bound downstream memory use."""
    start = 0
    while start < len(text):
        boundary = _WHITESPACE.search(text, start + block_bytes)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end
