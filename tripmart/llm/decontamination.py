"""Detect benchmark contamination in documents with SimHash, using only DataFrame operations.

A weighted SimHash is computed for each sliding window whose length matches a benchmark item. A multi-index
over the four blocks of each item fingerprint retrieves all items of that length within the Hamming radius.
Candidates are then verified using the exact weighted Jaccard similarity of their shingles.

A window can only reach the similarity threshold if at least that fraction of its shingles occurs in the
benchmark. Other windows are pruned before fingerprinting, which avoids most of the work without losing matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.documents import DOCUMENT_KEY, join_document_results, key_columns
from tripmart.llm.exchange import estimate_num_partitions
from tripmart.llm.resources import releasing_shuffles
from tripmart.llm.sharding import long_array
from tripmart.runtime import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MAX_WEIGHT = 16
_BLOCKS, _BLOCK_BITS = 4, 16
_MAX_BROADCAST_ROWS = 1_000_000
_ROUNDING_TOLERANCE = 1e-9

# Vote counts for bits i and i + 32 are packed into the two 32-bit lanes of one long.
_LANE_BITS = 32
_BOTH_LANES_MULTIPLIER = 1 << _LANE_BITS | 1
_CARRY_BIT = 30

_TILE_KEY = (*DOCUMENT_KEY, "tile_start")


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_distance: int = 15,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns by matching against ``benchmark`` (``item_id``, ``text``).

    Each match describes the best window for an item: ``item_id``, ``similarity``, the Hamming ``distance``
    between fingerprints, the zero-based ``first_word`` and the length in ``words``. Ties go to the earliest
    window. Words are lowercased runs of letters and digits. Shingles are weighted by inverse item frequency,
    so boilerplate shared across items contributes little.

    All rows are evaluated on their full text and returned, including duplicates and rows with null IDs.
    Existing columns with the same names are overwritten. A text shorter than an item is compared with it as
    a single window. Null texts, and texts or items shorter than one shingle, never match.
    """
    if shingle_words < 1 or not 0 < min_similarity <= 1 or max_distance < 0:
        raise ValueError(
            "A shingle needs a word, a similarity lies in (0, 1], and a distance cannot be negative."
        )
    with releasing_shuffles(docs.sparkSession):
        item_shingles = materialize(_build_item_shingles(benchmark, shingle_words))
        weights = _broadcast_if_small(
            item_shingles.select("shingle", "weight").distinct()
        )
        items = materialize(_compute_item_fingerprints(item_shingles))
        sizes = sorted(
            row.size for row in items.select("size").distinct().collect()
        ) or [1]

        tiles = materialize(
            _find_candidate_tiles(docs, weights, sizes, shingle_words, min_similarity)
        )
        windows = materialize(
            _compute_window_fingerprints(tiles, weights, sizes, min_similarity)
        )
        candidates = _join_within_hamming_distance(windows, items, max_distance)
        verified = _with_weighted_jaccard(candidates, tiles, item_shingles).filter(
            F.col("similarity") >= min_similarity
        )
        matches = materialize(_select_best_matches(verified, shingle_words))

    joined = join_document_results(docs, matches)
    return joined.withColumns(
        {
            "contaminated": F.isnotnull("matches"),
            "matches": F.coalesce("matches", F.array()),
        }
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias("words")


def _hash_shingle_at(position: Column, shingle_words: int) -> Column:
    return F.xxhash64(
        *(F.get("words", position + offset) for offset in range(shingle_words))
    )


def _explode_shingles(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``text`` into one row per ``shingle``, with its ``position`` and the text's shingle count, ``size``."""
    passthrough_columns = [name for name in rows.columns if name != "text"]
    shingle = _hash_shingle_at(F.col("position"), shingle_words)
    size = F.size("words") - shingle_words + 1
    # The outer explode and null-tolerant predicate prevent Spark from tokenizing each text twice.
    return (
        rows.select(*passthrough_columns, _words())
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .select(
            *passthrough_columns,
            "position",
            shingle.alias("shingle"),
            size.alias("size"),
        )
        .filter(F.coalesce(F.col("position") < F.col("size"), F.lit(False)))
    )


def _build_item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct shingles of each ``item``, with their frequency in it (``item_count``) and ``weight``."""
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "text"))
    )
    counts = (
        _explode_shingles(items, shingle_words)
        .groupBy("item", "item_id", "size", "shingle")
        .count()
    )
    weights = counts.groupBy("shingle").agg(
        F.ceil(_MAX_WEIGHT / F.count("*")).alias("weight")
    )
    return counts.withColumnRenamed("count", "item_count").join(weights, "shingle")


def _compute_item_fingerprints(item_shingles: DataFrame) -> DataFrame:
    weight = F.col("weight") * F.col("item_count")
    fingerprint = _majority_bits(
        [F.sum(votes) for votes in _packed_bit_votes(weight)],
        _carry_bias(F.sum(weight)),
    )
    return item_shingles.groupBy("item", "item_id", "size").agg(
        fingerprint.alias("item_fingerprint"), F.sum(weight).alias("item_weight")
    )


def _find_candidate_tiles(
    docs: DataFrame,
    weights: DataFrame,
    sizes: Sequence[int],
    shingle_words: int,
    min_similarity: float,
) -> DataFrame:
    """Return the ``shingles`` of each ``tile`` that has enough benchmark shingles to match the shortest item.

    Tiles overlap by half, so any window starting in the first half of a tile is fully contained in it.
    """
    stride, position = sizes[-1], F.col("position")
    aligned_start = position - position % stride
    tile_starts = F.explode(F.array(aligned_start - stride, aligned_start)).alias(
        "tile_start"
    )

    hits = _explode_shingles(docs.select(*key_columns(), "text"), shingle_words).join(
        weights, "shingle", "left_semi"
    )
    hit_counts = (
        hits.select(*DOCUMENT_KEY, tile_starts)
        .filter("tile_start >= 0")
        .groupBy(*_TILE_KEY)
        .count()
    )
    candidate_tiles = hit_counts.filter(
        F.col("count") >= min_similarity * sizes[0] - _ROUNDING_TOLERANCE
    )
    candidate_docs = materialize(
        candidate_tiles.groupBy(*DOCUMENT_KEY).agg(
            F.collect_list("tile_start").alias("tile_starts")
        )
    )

    tile_words = F.slice(
        "words", F.col("tile_start") + 1, 2 * stride + shingle_words - 1
    ).alias("words")
    positions = F.sequence(F.lit(0), F.size("words") - shingle_words)
    shingles = F.transform(
        positions, lambda position: _hash_shingle_at(position, shingle_words)
    )
    return (
        join_document_results(docs.select("doc_id", "text"), candidate_docs, "inner")
        .select(*key_columns(), "tile_starts", _words())
        .withColumn("tile_start", F.explode("tile_starts"))
        .select(*_TILE_KEY, tile_words)
        .distinct()
        .select(
            *_TILE_KEY, F.xxhash64(*_TILE_KEY).alias("tile"), shingles.alias("shingles")
        )
    )


def _compute_window_fingerprints(
    tiles: DataFrame, weights: DataFrame, sizes: Sequence[int], min_similarity: float
) -> DataFrame:
    """Use prefix sums to compute the ``fingerprint`` and ``weight`` of each window matching an item's ``size``."""
    weight = F.coalesce("weight", F.lit(_MAX_WEIGHT))
    is_hit = F.isnotnull("weight").cast("bigint")
    window_spec = (
        Window.partitionBy("tile")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    terms = [*_packed_bit_votes(weight), weight, is_hit]
    prefix_sums = F.struct(
        "position",
        F.array(*(F.sum(term).over(window_spec) for term in terms)).alias("sums"),
    )
    ordered_sums = F.flatten(F.sort_array(F.collect_list("running"))["sums"])
    tile_sums = (
        tiles.select(
            "tile", "tile_start", F.posexplode("shingles").alias("position", "shingle")
        )
        .join(weights, "shingle", "left")
        .repartition(
            estimate_num_partitions(
                tiles.sparkSession, tiles.count() * 2 * sizes[-1] * len(terms) * 8
            ),
            "tile",
        )
        .select("tile", "tile_start", prefix_sums.alias("running"))
        .groupBy("tile", "tile_start")
        .agg(
            F.concat(long_array([0] * len(terms)), ordered_sums).alias("sums"),
            F.count("*").alias("tile_size"),
        )
    )

    start, size, start_offset, end_offset = map(
        F.col, ("start", "size", "before", "after")
    )
    is_first_window = F.col("tile_start") + start == 0
    end = F.when(
        is_first_window, F.least(size, F.col("tile_size").cast("int"))
    ).otherwise(start + size)
    *votes, total_weight, hits = (
        F.get("sums", end_offset + i) - F.get("sums", start_offset + i)
        for i in range(len(terms))
    )
    return (
        tile_sums.withColumn("size", F.explode(long_array(sizes).cast("array<int>")))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(sizes[-1] - 1))))
        .withColumns({"before": start * len(terms), "after": end * len(terms)})
        .filter(hits >= min_similarity * size - _ROUNDING_TOLERANCE)
        .withColumns({"weight": total_weight, "head_start": _carry_bias(total_weight)})
        .select(
            "tile",
            "start",
            "size",
            "weight",
            _majority_bits(votes, F.col("head_start")).alias("fingerprint"),
        )
    )


def _packed_bit_votes(weight: Column) -> list[Column]:
    """Return the weighted SimHash votes of a ``shingle``, packed as one long per pair of bits."""
    return [
        F.shiftrightunsigned("shingle", bit).bitwiseAND(_BOTH_LANES_MULTIPLIER) * weight
        for bit in range(_LANE_BITS)
    ]


def _carry_bias(total_weight: Column) -> Column:
    """Return the bias that sets each lane's carry bit exactly when its count exceeds half the total weight."""
    return (
        (1 << _CARRY_BIT) - 1 - F.shiftright(total_weight, 1)
    ) * _BOTH_LANES_MULTIPLIER


def _majority_bits(votes: Sequence[Column], head_start: Column) -> Column:
    carries = (
        F.shiftright(pair + head_start, _CARRY_BIT).bitwiseAND(_BOTH_LANES_MULTIPLIER)
        for pair in votes
    )
    return reduce(
        lambda acc, bits: acc.bitwiseOR(bits),
        (F.shiftleft(pair, i) for i, pair in enumerate(carries)),
    )


def _join_within_hamming_distance(
    windows: DataFrame, items: DataFrame, max_distance: int
) -> DataFrame:
    """Join each window to all items of the same size whose fingerprint is within ``max_distance``.

    By the pigeonhole principle, one of the four blocks contains at most a quarter of the differing bits.
    Each item is therefore indexed under every block value within that radius of its own.
    """
    bit_subsets = (
        bits
        for count in range(max_distance // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    flip_masks = long_array([sum(1 << bit for bit in bits) for bits in bit_subsets])

    def explode_block_keys(fingerprint: str) -> Column:
        values = (
            F.shiftright(fingerprint, i * _BLOCK_BITS).bitwiseAND(2**_BLOCK_BITS - 1)
            for i in range(_BLOCKS)
        )
        table_offset = F.col("size").cast("bigint") * _BLOCKS
        return F.explode(
            F.array(
                *(
                    F.shiftleft(table_offset + i, _BLOCK_BITS) + value
                    for i, value in enumerate(values)
                )
            )
        )

    index = _broadcast_if_small(
        items.withColumn("key", explode_block_keys("item_fingerprint"))
        .withColumn("flip", F.explode(flip_masks))
        .select(
            F.col("key").bitwiseXOR(F.col("flip")).alias("key"),
            "item",
            "item_fingerprint",
        )
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    return (
        windows.withColumn("key", explode_block_keys("fingerprint"))
        .join(index, "key")
        .select("tile", "start", "weight", "item", distance.alias("distance"))
        .filter(F.col("distance") <= max_distance)
        .distinct()
        .join(items.drop("item_fingerprint"), "item")
    )


def _with_weighted_jaccard(
    candidates: DataFrame, tiles: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Compute the weighted Jaccard ``similarity`` of each window-item pair, treating shingles as multisets."""
    pair_columns = [
        *_TILE_KEY,
        "start",
        "size",
        "item",
        "item_id",
        "distance",
        "both_weights",
    ]
    intersection_weight = F.sum(F.least("count", "item_count") * F.col("weight"))
    return (
        candidates.join(tiles, "tile")
        .withColumn("size", F.least("size", F.size("shingles")))
        .withColumn("both_weights", F.col("weight") + F.col("item_weight"))
        .select(
            *pair_columns,
            F.explode(F.slice("shingles", F.col("start") + 1, F.col("size"))).alias(
                "shingle"
            ),
        )
        .join(
            _broadcast_if_small(
                item_shingles.select("item", "shingle", "item_count", "weight")
            ),
            ["item", "shingle"],
        )
        .groupBy(*pair_columns, "shingle", "item_count", "weight")
        .count()
        .groupBy(*pair_columns)
        .agg(
            (intersection_weight / (F.col("both_weights") - intersection_weight)).alias(
                "similarity"
            )
        )
    )


def _select_best_matches(verified: DataFrame, shingle_words: int) -> DataFrame:
    first_word = (F.col("tile_start") + F.col("start")).alias("first_word")
    word_count = (F.col("size") + shingle_words - 1).alias("words")
    match = F.struct("item_id", "similarity", "distance", first_word, word_count)
    best = verified.groupBy(*DOCUMENT_KEY, "item").agg(
        F.max_by(match, F.struct("similarity", -first_word)).alias("match")
    )
    return best.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a benchmark-derived table and add a broadcast hint if its row count is small enough."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= _MAX_BROADCAST_ROWS else rows
