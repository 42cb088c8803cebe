"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random

import pytest
from xxhash import xxh64_intdigest

from larkhouse.llm.queries import near_duplicates
from larkhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_hamming_edges,
    simhash,
)
from larkhouse.sources.literals import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_document,
    make_docs_df,
    lower_ascii,
    generate_prose,
    random_texts,
    stored_rows,
    split_words,
)
from tests.support import collect_sorted_rows


def fingerprint(text, size=3):
    words = split_words(lower_ascii(text))
    shingles = (
        [words[i : i + size] for i in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    for i, value in enumerate(fingerprints):
        yield from (
            (i, j)
            for j in range(i)
            if (value ^ fingerprints[j]).bit_count() <= max_distance
        )


def find_component_roots(node_count, edges):
    roots = list(range(node_count))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def expected_simhash_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [fingerprint(text) for _, text, *_ in rows]
    roots = find_component_roots(len(rows), find_near_duplicate_pairs(fingerprints, 2))
    return [
        (row[0], f"{fingerprints[i]:016x}", rows[roots[i]][0], roots[i] == i)
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_bitwise_reference(size):
    sparse_text = "a" + " " * 600_000 + "b"
    for text in [
        *random_texts(["a ", "B\n", "É", " ", "\x1c", "\x0b"], 200, 12),
        LONG_TEXT,
        sparse_text,
        sparse_text + " c d",
    ]:
        assert simhash(text.encode(), size) % 2**64 == fingerprint(text, size)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(2, 2048), (2, 30), (3, 60), (0, 1)]
)
def test_blocking_preserves_components_when_buckets_are_split_or_span_batches(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    fingerprints = list(
        {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            for centre in rng.choices(centres, [20] + [1] * 11, k=900)
        }
    )
    signed_rows = [
        (value - (value >> 63 << 64), i) for i, value in enumerate(fingerprints)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    try:
        nodes_df = create_local_df(spark, signed_rows, "fingerprint bigint, node int")
        edges = collect_sorted_rows(
            build_hamming_edges(nodes_df, distance, bucket_limit)
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert find_component_roots(len(signed_rows), edges) == find_component_roots(
        len(signed_rows), find_near_duplicate_pairs(fingerprints, distance)
    )


def test_groups_match_reference_for_chained_edits_and_edge_cases(spark):
    words = generate_prose(1, 1500).split()
    rows = [
        *EDGE_CASE_ROWS,
        *(
            make_document(200 - i, " ".join(words[3 * i : 3 * i + 1200]))
            for i in range(60)
        ),
    ]
    groups_df = find_near_duplicates(make_docs_df(spark, rows))
    formatted_df = groups_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id", "kept"
    )
    assert collect_sorted_rows(formatted_df) == collect_sorted_rows(
        expected_simhash_groups(rows)
    )


def test_deduplication_retains_one_full_row_per_group(spark):
    rows = [
        make_document(2, generate_prose(1)),
        make_document(3, generate_prose(1).upper()),
        make_document(None, ""),
        make_document(4, None, None, None),
    ]
    assert collect_sorted_rows(drop_near_duplicates(make_docs_df(spark, rows * 2))) == [
        rows[0],
        rows[3],
    ]


def test_near_duplicate_report_matches_reference_on_sample(spark, sample):
    assert collect_sorted_rows(near_duplicates(spark, sample)) == collect_sorted_rows(
        expected_simhash_groups(stored_rows(sample))
    )
