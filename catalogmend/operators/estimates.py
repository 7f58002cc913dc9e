"""Quick estimates before a job runs: sketches and sampled dry runs.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge map-side, so an estimate costs one scan and a tiny shuffle whatever the
number of distinct keys. The outcome dry run reads headers of a hash-sampled
fraction of candidates only: the sample is drawn before the header join, so the
other files are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmend.operators.candidates import dotless_files
from catalogmend.schemas import IMAGE_FILE_TYPES

# Relative standard deviation of the sketches; 1% keeps counts well within 5%.
SKETCH_RSD = 0.01


def scope_size_estimate(request_scope_rows: DataFrame) -> DataFrame:
    """Estimated distinct documents per (workspace_id, job_id).

    ``request_scope_rows`` may hold repeated documents; the sketch ignores repeats.
    """
    return request_scope_rows.groupBy("workspace_id", "job_id").agg(
        F.approx_count_distinct("document_id", SKETCH_RSD).cast("double").alias("documents_est")
    )


def candidate_estimate(files: DataFrame) -> DataFrame:
    """Estimated distinct dotless image files per workspace."""
    return (
        dotless_files(files, None, IMAGE_FILE_TYPES)
        .groupBy("workspace_id")
        .agg(F.approx_count_distinct("file_id", SKETCH_RSD).cast("double").alias("files_est"))
    )


def hash_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a hash of the key.

    The decision depends only on the key and the seed, so a recomputed partition
    picks the same rows.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    buckets = 1 << 20
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(buckets))
    return df.where(draw < int(fraction * buckets))


def scale_counts(sampled_plan: DataFrame, fraction: float) -> DataFrame:
    """Outcome counts of a sampled plan scaled up by 1 / fraction."""
    return sampled_plan.groupBy("outcome").agg((F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("files_est"))
