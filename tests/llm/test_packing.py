"""Tests for tokenization and sequence packing, checked against the tokenizer and a sequential reference packer."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from larkhouse.llm.packing import build_sequences, pack_pieces, plan_patterns
from larkhouse.llm.queries import TOKENIZER_FILE, packed_pieces, build_packing_layout
from larkhouse.llm.tokens import Encoder, WordTokenCache, tokenize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    texts_to_df,
    generate_prose,
    random_texts,
    stored_rows,
)
from tests.support import collect_sorted_rows


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_valid_layout(layout, rows):
    """Assert that pieces match the documents' token IDs and are contiguous from offset 0. Return the fill ratio."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(pack_token_ids(piece)), len(ids))
            )
    assert collect_sorted_rows(
        layout.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    ) == collect_sorted_rows(expected)

    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        layout.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 2048
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sum(sequence_lengths.values()) / (2048 * len(sequence_lengths))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer, WordTokenCache())
    fragments = [
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        " ",
        "́",
        "\x01",
        "e",
        "ΟΣ",
        "İ",
        "'s",
        "'",
        "42",
        "!?",
    ]
    fragments += ["Lark", "É", "×", "Ж", ".", ",", "😀", "<|endoftext|>"]
    for texts in batched(
        [
            *random_texts(fragments, 5000, 12),
            *(f"J{chr(code_point)}." for code_point in range(0x800)),
        ],
        7,
    ):
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.binary())) == expected, texts


def test_word_cache_respects_capacity_and_handles_hash_collisions(monkeypatch):
    words = pa.array([b"x" * 99, b"", b"lark", b"wren"])
    ids = pa.array([b"0", b"1", b"2", b"3"])
    cache = WordTokenCache(capacity=2)
    cache.add(words[:2], ids[:2])
    cache.add(words[2:], ids[2:])
    assert cache.get(words).to_pylist() == [None, b"1", b"2", None]

    monkeypatch.setattr(
        WordTokenCache,
        "_hashed",
        staticmethod(lambda words: np.zeros(len(words), np.int64)),
    )
    colliding_cache = WordTokenCache()
    colliding_cache.add(words, ids)
    assert colliding_cache.get(words).to_pylist() == [None, b"1", None, None]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_sequential_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    piece_lengths = [
        rng.randint(1, rng.choice((5, 20, 32))) for _ in range(rng.randint(1, 300))
    ]
    sequence_lengths = []
    for length in sorted(piece_lengths, reverse=True):
        if sequence_lengths and min(sequence_lengths) + length <= 32:
            sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
        else:
            sequence_lengths.append(length)
    patterns = plan_patterns(Counter(piece_lengths), 32)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(sequence_lengths)


def test_plan_size_is_bounded_regardless_of_corpus_size():
    patterns = plan_patterns(
        {length: 10**12 // length for length in range(1, 513)}, 512
    )
    assert len(patterns) <= 2 * 512


def test_packs_all_edge_case_and_duplicate_rows(spark):
    assert_valid_layout(
        build_packing_layout(make_docs_df(spark, EDGE_CASE_ROWS)), EDGE_CASE_ROWS
    )


def test_packs_sample_with_little_padding(spark, sample):
    assert assert_valid_layout(packed_pieces(spark, sample), stored_rows(sample)) > 0.99


def test_sequences_contain_document_tokens_followed_by_padding(spark):
    texts = [generate_prose(seed, seed) for seed in range(12)]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = tokenize(
        texts_to_df(spark, texts), tokenizer_path(), end_id=1, max_tokens=64
    )
    sequences = build_sequences(
        pack_pieces(pieces, 64), pad_id=7, max_tokens=64
    ).collect()
    for row in sequences:
        ids = [
            token
            for doc_id in row.doc_ids
            for token in (*tokenizer.encode(texts[doc_id]).ids, 1)
        ]
        assert row.ids == pack_token_ids(ids + [7] * (64 - len(ids))) and sum(
            row.lengths
        ) == len(ids)
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(12)
    )


def test_rejects_pieces_with_out_of_range_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.range(10).selectExpr("id AS doc_id", "0L AS start", "id AS length"), 8
        )
