"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints that differ in at most d bits agree on at least one of any d + 1 blocks (Manku et al., "Detecting
Near-Duplicates for Web Crawling", 2007). Fingerprints are therefore bucketed by block, and Hamming distance is checked
only within each bucket. Oversized buckets are split recursively on their remaining bits, which bounds the bucket size
without missing any matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from larkhouse.llm.row_keys import ROW_KEY, select_retained_docs
from larkhouse.llm.texts import iter_text_blocks, map_texts
from larkhouse.operators.frames import union_by_name, with_column
from larkhouse.operators.graph import connected_components
from larkhouse.operators.skew import join_salted
from larkhouse.sources.scratch import materialize

SEED = 42
# Maximum number of distinct fingerprints in a bucket before it is split further.
MAX_BUCKET_SIZE = 2048


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text: the bits that are set in more than half of its shingle hashes."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in _hash_shingles(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the cluster's smallest id), ``kept`` and ``row_key`` per row.
    ASCII case is ignored. A text shorter than a shingle is one shingle, and a null or blank text has fingerprint 0.
    Exactly one row per cluster is kept, even if its smallest id is duplicated. Null ids sort last.
    Long texts are not truncated, empty input returns no rows, and other columns are ignored regardless of name.
    """
    fingerprint = map_texts(
        partial(simhash, shingle_words=shingle_words), "bigint"
    ).alias("fingerprint")
    member_expr = "struct(row_key.doc_id IS NULL AS unnamed, row_key, monotonically_increasing_id() AS serial) AS member"
    members = materialize(
        docs.select(fingerprint, F.expr(f"{ROW_KEY} AS row_key")).selectExpr(
            "fingerprint", member_expr
        )
    )
    # Deduplicate to one graph node per distinct fingerprint.
    nodes = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("node"))
    )
    roots = connected_components(
        build_hamming_edges(nodes, max_distance), "node", "other"
    )
    fingerprint_roots = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS root"
    )
    return join_salted(
        members, fingerprint_roots, "fingerprint", "member.serial"
    ).selectExpr(
        "member.row_key.doc_id",
        "fingerprint",
        "root.row_key.doc_id AS component_id",
        "member.serial = root.serial AS kept",
        "member.row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all of their columns."""
    return select_retained_docs(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def build_hamming_edges(
    nodes: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build edges that connect nodes within Hamming distance ``max_distance``. Fingerprints must be distinct.

    Returns ``node`` and ``other``. Each bucket emits a spanning forest of its matching pairs, so fewer edges than nodes.
    """
    if max_distance < 0 or max_bucket_size < 2**max_distance:
        raise ValueError(
            f"buckets of {max_bucket_size} cannot be reached at a distance of {max_distance} bits"
        )
    bounded_buckets, masks = [], [0]
    members = with_column(nodes, "bucket", "struct(0L AS mask)")
    while masks:
        members = _split_buckets(members, masks, max_distance + 1)
        oversized_buckets = materialize(
            members.groupBy("bucket").count().filter(F.col("count") > max_bucket_size)
        )
        masks = [
            mask
            for (mask,) in oversized_buckets.select("bucket.mask").distinct().collect()
        ]
        if masks:
            flagged = materialize(
                join_salted(members, oversized_buckets, "bucket", "fingerprint")
            )
            bounded_buckets.append(flagged.filter("count IS NULL").drop("count"))
            members = flagged.filter("count IS NOT NULL")
    sorted_members = (
        union_by_name([*bounded_buckets, members])
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
    )
    node_type = nodes.schema["node"].dataType.simpleString()
    return sorted_members.mapInArrow(
        partial(_join_buckets, max_distance=max_distance),
        f"node {node_type}, other {node_type}",
    )


def _hash_shingles(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    def hash_batch(shingles: Iterator) -> np.ndarray:
        return np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )

    words, is_short = [], True
    for block in iter_text_blocks(text):
        words += block.lower().split()
        if len(words) >= shingle_words:
            yield hash_batch(
                zip(*(words[offset:] for offset in range(shingle_words)), strict=False)
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield hash_batch([words])


def _split_buckets(members: DataFrame, masks: list[int], num_blocks: int) -> DataFrame:
    """Split each bucket's unmasked bits into ``num_blocks`` blocks and explode its members into one sub-bucket per block."""

    def build_child_masks(mask: int) -> str:
        unmasked_bits = np.array(
            [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
        ).view(np.int64)
        return ", ".join(
            f"{mask | int(np.bitwise_or.reduce(block))}L"
            for block in np.array_split(unmasked_bits, num_blocks)
        )

    when_clauses = " ".join(
        f"WHEN {mask}L THEN array({build_child_masks(mask)})" for mask in masks
    )
    exploded = members.selectExpr(
        "fingerprint", "node", f"explode(CASE bucket.mask {when_clauses} END) AS mask"
    )
    return exploded.selectExpr(
        "fingerprint", "node", "struct(mask, fingerprint & mask AS bits) AS bucket"
    )


def _join_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join rows sorted by bucket and yield edges. Each batch's last bucket is carried over to the next batch."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        masks, bits = (field.to_numpy() for field in rows["bucket"].flatten())
        bucket_ids = np.cumsum(
            np.r_[False, (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1])]
        )
        roots = _find_component_roots(
            bucket_ids, rows["fingerprint"].to_numpy().view(np.uint64), max_distance
        )
        non_roots = np.flatnonzero(roots != np.arange(len(rows)))
        yield pa.record_batch(
            {
                "node": rows["node"].take(non_roots),
                "other": rows["node"].take(roots[non_roots]),
            }
        )
        carryover = [rows[int(np.searchsorted(bucket_ids, bucket_ids[-1])) :]]


def _find_component_roots(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component within its bucket, using union-find."""
    roots = np.arange(len(bucket_ids))
    remaining_in_bucket = (
        np.searchsorted(bucket_ids, bucket_ids, side="right") - roots - 1
    )
    indices = np.arange(len(bucket_ids))
    for offset in range(1, remaining_in_bucket.max() + 1):
        indices = indices[remaining_in_bucket[indices] >= offset]
        matches = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + offset])
            <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            left_roots = roots[matches]
            right_roots = roots[matches + offset]
            roots[np.maximum(left_roots, right_roots)] = np.minimum(
                left_roots, right_roots
            )
            while not np.array_equal(roots, next_roots := roots[roots]):
                roots = next_roots
    return roots
