"""Near-duplicate detection using SimHash and a meet-in-the-middle search over Hamming balls.

Two fingerprints within the radius share a bit-flipped variant half the radius from each. Every distinct
fingerprint emits its variants as shuffle keys, and colliding pairs are deduplicated and verified. The
number of fingerprints that can emit a given variant is bounded, so there are no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.files import generate_unique_name
from tripmart.functions.columns import ColumnOrName, quoted
from tripmart.llm.arrays import group_minimum, factorize_keys
from tripmart.llm.components import connected_components
from tripmart.llm.documents import DOCUMENT_KEY, key_columns, encode_utf8
from tripmart.llm.exchange import (
    PACKED_SCHEMA,
    shuffle_packed_records,
    pack_by_partition,
    estimate_num_partitions,
)
from tripmart.llm.resources import releasing_shuffles
from tripmart.runtime import materialize

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_VARIANT_BATCH_SIZE = 1 << 20


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. Null text or text without words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(encode_utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts are hashed
    without truncation, and those without words form one group. Duplicate rows are preserved, and other
    columns are ignored. Rows with a null id are grouped normally; a group containing only null ids has
    a null ``component_id``.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the minimum id from each near-duplicate group, preserving all columns.

    See ``find_near_duplicate_groups`` for how rows are grouped.
    """
    min_id_df = _assign_components(docs, shingle_words, max_distance).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    canonical_df = min_id_df.groupBy("root", "doc_id").agg(
        F.min("version").alias("version")
    )
    join_key_col = generate_unique_name()
    row_number_col = generate_unique_name()
    canonical_keys_df = materialize(
        canonical_df.select(F.concat_ws("/", *DOCUMENT_KEY).alias(join_key_col))
    )
    # Duplicate rows are partially removed before the only shuffle of the texts, which the join then reuses.
    non_text_cols = (quoted(name) for name in docs.columns if name != "text")
    dedup_window = Window.partitionBy(join_key_col).orderBy(
        F.to_json(F.struct(*non_text_cols))
    )
    ranked_df = docs.withColumn(
        join_key_col, F.concat_ws("/", *key_columns())
    ).withColumn(row_number_col, F.row_number().over(dedup_window))
    return (
        ranked_df.filter(F.col(row_number_col) == 1)
        .join(canonical_keys_df, join_key_col)
        .drop(join_key_col, row_number_col)
    )


def build_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a`` < ``b`` that connect all distinct fingerprints within ``max_distance`` of each other.

    Connections may be transitive: fingerprints that share a variant are each paired only with the
    fingerprint nearest to that variant.
    """
    masks, num_inner_masks = build_hamming_ball_masks(max_distance)
    dtype = np.dtype([("variant", "<u8"), ("mask", np.min_scalar_type(len(masks)))])
    variants_per_fingerprint = (len(masks) + num_inner_masks) / 2
    num_partitions = estimate_num_partitions(
        fingerprints.sparkSession,
        fingerprints.count() * variants_per_fingerprint * dtype.itemsize,
    )

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for chunk in np.array_split(
                values, 1 + len(values) * len(masks) // _VARIANT_BATCH_SIZE
            ):
                row_indices, mask_indices = np.nonzero(
                    select_masks_to_emit(chunk, masks, num_inner_masks)
                )
                variants = np.empty(len(row_indices), dtype)
                variants["variant"], variants["mask"] = (
                    chunk[row_indices] ^ masks[mask_indices],
                    mask_indices,
                )
                yield pack_by_partition(variants, variants["variant"], num_partitions)

    def emit_candidate_pairs(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        collisions = _find_collisions(np.concatenate(list(batches)))
        min_mask_indices = group_minimum(
            factorize_keys(collisions["variant"]), collisions["mask"]
        )
        is_candidate = (min_mask_indices < num_inner_masks) & (
            min_mask_indices != collisions["mask"]
        )
        endpoints = [
            (collisions["variant"] ^ masks[indices])[is_candidate].view(np.int64)
            for indices in (min_mask_indices, collisions["mask"])
        ]
        yield pa.record_batch(
            {"a": np.minimum(*endpoints), "b": np.maximum(*endpoints)}
        )

    packed_df = (
        fingerprints.select("fingerprint")
        .repartition(num_partitions)
        .mapInArrow(emit_variants, PACKED_SCHEMA)
    )
    candidates_df = shuffle_packed_records(
        packed_df, num_partitions, dtype, emit_candidate_pairs, "a bigint, b bigint"
    ).distinct()
    return candidates_df.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    )


def build_hamming_ball_masks(radius: int) -> tuple[np.ndarray, int]:
    """Return the XOR masks that generate variants, ordered by bit count, and the number of inner masks.

    Inner masks flip at most ``radius // 2`` bits. An odd radius has no exact midpoint, so one fingerprint
    uses an outer mask that flips one more bit. The majority of an odd number of differing bits lie in one
    half of the fingerprint, so outer masks never need to span both halves.
    """
    flips = [
        bits
        for size in range(radius // 2 + 1)
        for bits in combinations(range(_BITS), size)
    ]
    num_inner_masks = len(flips)
    if radius % 2:
        for half in (range(_BITS // 2), range(_BITS // 2, _BITS)):
            flips.extend(combinations(half, radius // 2 + 1))
    return (
        np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64),
        num_inner_masks,
    )


def select_masks_to_emit(
    fingerprints: np.ndarray, masks: np.ndarray, num_inner_masks: int
) -> np.ndarray:
    """Return a boolean matrix indicating which masks to apply to each fingerprint.

    Inner masks always apply. An outer mask applies only if the fingerprint has the mask's lowest bit set,
    since only one fingerprint of a pair needs to use it.
    """
    should_emit = fingerprints[:, None] & (masks & -masks) != 0
    should_emit[:, :num_inner_masks] = True
    return should_emit


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "A shingle needs at least one word, and a distance cannot be negative."
        )
    with releasing_shuffles(docs.sparkSession):
        hashed_df = materialize(
            docs.select(
                *key_columns(), simhash("text", shingle_words).alias("fingerprint")
            )
        )
        distinct_df = materialize(
            hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        roots_df = connected_components(
            build_hamming_edges(distinct_df, max_distance)
        ).toDF("fingerprint", "root")
        with_roots_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        component_ids_df = materialize(
            with_roots_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        assignments_df = materialize(
            with_roots_df.drop("first_id").join(component_ids_df, "root")
        )
    return hashed_df.join(assignments_df, "fingerprint")


def _find_collisions(variants: np.ndarray) -> np.ndarray:
    """Return the records whose variant occurs more than once."""
    order = np.argsort(variants["variant"])
    sorted_variants = variants["variant"][order]
    duplicate_indices = np.flatnonzero(sorted_variants[1:] == sorted_variants[:-1])
    return variants.take(order[np.union1d(duplicate_indices, duplicate_indices + 1)])


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
