"""Tokenize documents into chunks of token ids."""

from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from larkhouse.llm.texts import TEXT_BYTES

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

# Delimits the words batched into one tokenizer call. The output is split back into words at its token id.
_SEPARATOR = b"\x01"
_WORDS_PER_CALL = 200
_WORD_CACHE_CAPACITY = 650_000
_MAX_CACHED_WORD_LENGTH = 32
# Latin or Cyrillic letters with optional trailing punctuation. İ is excluded: it folds to i plus a combining mark.
_WORD_AND_PUNCTUATION_PATTERN = (
    "^(?P<stem>[A-Za-zÀ-ÖØ-öø-įı-ȿЀ-ѿ]+)(?P<ending>[.,;:!?]*)$"
)


class WordTokenCache:
    """Token id cache for up to ``capacity`` short words, backed by flat arrays that use a third of a dict's memory.

    Words are looked up by hash and then checked for equality, so a hash collision only causes a cache miss.
    """

    def __init__(self, capacity: int = _WORD_CACHE_CAPACITY) -> None:
        self._capacity = capacity
        self._words = self._ids = pa.nulls(1, pa.binary())
        # The sorted hashes end with a max-value sentinel that maps to a null word and keeps binary searches in bounds.
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._places = np.zeros(1, np.int32)

    def get(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return each word's token ids, or null on a cache miss."""
        indices = self._places[np.searchsorted(self._hashes, self._hashed(words))]
        return self._ids.take(
            pc.if_else(pc.equal(self._words.take(indices), words), indices, None)
        )

    def add(self, words: pa.BinaryArray, ids: pa.BinaryArray) -> None:
        """Cache new short words until the capacity is reached."""
        cacheable_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        if not len(
            new_indices := cacheable_indices[: self._capacity + 1 - len(self._words)]
        ):
            return
        hashes = self._hashed(words.take(new_indices))
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._places = np.insert(
            self._places, insert_positions, len(self._words) + order
        )
        self._words = pa.concat_arrays([self._words, words.take(new_indices)])
        self._ids = pa.concat_arrays([self._ids, ids.take(new_indices)])

    @staticmethod
    def _hashed(words: pa.BinaryArray) -> np.ndarray:
        return np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        )


class Encoder:
    """Encodes texts as token ids packed into bytes, without adding special tokens.

    A tokenizer that drops whitespace, ignores case and splits off punctuation encodes each stem independently. In that
    case, each distinct stem in a batch is encoded once and stored in ``cache``, up to its capacity. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, cache: WordTokenCache) -> None:
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._known = cache
        self._divider = self._ids(_SEPARATOR)
        probe = " McCafé?!  And,\n\t3 it's \x01 Дом.\r\n"
        split_probe = "mccafé ?! and , 3 it's \x01 Дом ."
        per_part_ids = b"".join(
            self._plain_ids(part) or self._ids(part).tobytes()
            for part in split_probe.encode().split()
        )
        self._by_stem = (
            len(self._divider) == 1
            and per_part_ids == self._ids(probe.encode()).tobytes()
        )

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the packed token ids of each text."""
        if not self._by_stem:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
        words = word_lists.flatten().dictionary_encode()
        stems, punctuation = pc.extract_regex(
            words.dictionary, _WORD_AND_PUNCTUATION_PATTERN
        ).flatten()
        parts = pc.coalesce(
            pc.ascii_lower(stems), words.dictionary
        ), punctuation.fill_null("")
        ids = pc.binary_join_element_wise(*map(self._look_up, parts), b"").take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _ids(self, text: bytes) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoded.ids, ID_TYPE)

    def _plain_ids(self, part: bytes) -> bytes | None:
        """Fast path for lowercase ASCII words: skip normalisation and pre-tokenization, which cost more than BPE merges."""
        if not part.isalpha():
            return None
        return b"".join(
            [
                token.id.to_bytes(ID_BYTES, "little")
                for token in self._merge(part.decode())
            ]
        )

    def _look_up(self, parts: pa.StringArray) -> pa.BinaryArray:
        parts = parts.cast(pa.binary()).dictionary_encode()
        cached_ids = self._known.get(parts.dictionary)
        cache_misses = parts.dictionary.filter(cached_ids.is_null())
        ids_by_part = {
            part: self._plain_ids(part)
            for part in cache_misses.to_numpy(zero_copy_only=False)
        }
        for batch in batched(
            [part for part, ids in ids_by_part.items() if ids is None], _WORDS_PER_CALL
        ):
            ids_by_part.update(zip(batch, self._encode_each(batch), strict=True))
        new_ids = pa.array(list(ids_by_part.values()), pa.binary())
        self._known.add(cache_misses, new_ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids).take(
            parts.indices
        )

    def _encode_each(self, words: Sequence[bytes]) -> list[bytes]:
        ids = self._ids((b" " + _SEPARATOR + b" ").join(words))
        separator_offsets = (
            np.flatnonzero(ids == self._divider[0]) * ID_BYTES
        ).tolist()
        if len(separator_offsets) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        return [
            packed[prev_end + ID_BYTES : end]
            for prev_end, end in pairwise([-ID_BYTES, *separator_offsets, len(packed)])
        ]


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Encode each document, append ``end_id``, and split the ids into chunks of ``max_tokens`` plus any remainder.

    Returns ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and ``ids`` per chunk.
    A null or empty text yields one chunk containing only ``end_id``. Duplicate rows each yield their own chunks, even
    with a null id. Empty input returns no rows, and other columns are ignored regardless of name. The tokenizer file
    must be in the ``tokenizers`` library format and is read on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A Python worker deserializes a broadcast only once, so all of its tasks share the word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, WordTokenCache())
    )
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()
    chunk_bytes = max_tokens * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*broadcast_state.value)
        for batch in batches:
            encoded = [ids + eos_bytes for ids in encoder.encode(batch["text"])]
            chunk_starts = [
                (row, offset)
                for row, ids in enumerate(encoded)
                for offset in range(0, len(ids), chunk_bytes)
            ]
            chunks = {
                "doc_id": batch["doc_id"].take(
                    pa.array([row for row, _ in chunk_starts], pa.int64())
                ),
                "start": pa.array(
                    [offset // ID_BYTES for _, offset in chunk_starts], pa.int64()
                ),
                "doc_tokens": pa.array(
                    [len(encoded[row]) // ID_BYTES for row, _ in chunk_starts],
                    pa.int64(),
                ),
                "ids": pa.array(
                    [
                        encoded[row][offset : offset + chunk_bytes]
                        for row, offset in chunk_starts
                    ],
                    pa.binary(),
                ),
            }
            yield pa.record_batch(chunks)

    texts = docs.selectExpr("doc_id", f"{TEXT_BYTES} AS text")
    schema = f"doc_id {texts.schema[0].dataType.simpleString()}, start bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).selectExpr(
        "doc_id", "start", f"length(ids) DIV {ID_BYTES} AS length", "doc_tokens", "ids"
    )
