"""Deterministic, size-limited stratified sampling of labelled rows for training the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.runtime import materialize, temporarily

_HASH_RANGE = 1 << 62


def sample_per_label(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` rows, with an equal quota for each ``label``.

    Rows are selected by the hash of ``key``, so the sample is independent of partitioning and is
    deduplicated by key within each label. Adds ``label_rows``, the label's row count before sampling.
    """
    hashed_df = df.withColumn("draw", F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE)))
    # Rows may contain full texts, so scan them twice instead of caching: once for hashes, once for the sample.
    with temporarily(hashed_df.select("label", "draw")) as label_hashes_df:
        cutoffs_df = materialize(_compute_label_cutoffs(label_hashes_df, max_rows))
    sampled_df = hashed_df.join(F.broadcast(cutoffs_df), "label").filter(
        "draw <= cutoff"
    )
    return sampled_df.dropDuplicates(["label", "draw"]).drop("draw", "cutoff")


def _compute_label_cutoffs(label_hashes_df: DataFrame, max_rows: int) -> DataFrame:
    """Return each label's row count (``label_rows``) and the largest hash within its quota (``cutoff``)."""
    label_counts_df = materialize(
        label_hashes_df.groupBy("label").agg(F.count("*").alias("label_rows"))
    )
    num_labels = label_counts_df.count()
    if num_labels > max_rows:
        raise ValueError(
            f"{max_rows} rows cannot hold an example of each of {num_labels} labels."
        )
    quota = max_rows // max(num_labels, 1)

    # Pre-filter to the quota plus a margin, leaving few enough hashes per label to collect and sort for the cutoff.
    return (
        label_hashes_df.join(F.broadcast(label_counts_df), "label")
        .filter(F.col("draw") / _HASH_RANGE * F.col("label_rows") <= 1.2 * quota + 20)
        .groupBy("label", "label_rows")
        .agg(
            F.array_max(F.slice(F.sort_array(F.collect_set("draw")), 1, quota)).alias(
                "cutoff"
            )
        )
    )
