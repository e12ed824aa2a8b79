"""Compacting landed hour folders: many small files into fewer large ones.

Each folder combination is rewritten as a whole: its lines are laid out in
files of about ``target_bytes`` and written to a staging folder, which then
replaces the landing tree in one publish, so readers never see a folder half
rewritten. Lines are copied byte for byte, repeats and unparseable ones
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.operators.landing import PARTITIONS
from quakelake.session import scratch_dir
from quakelake.sinks import files
from quakelake.sources.tables import landing_lines

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def compact(spark: SparkSession, lines: DataFrame, landing_path: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> None:
    """Write ``lines`` (line plus folder levels) as compacted files and publish them at ``landing_path``.

    Each folder gets ``ceil(folder bytes / target_bytes)`` files, and never more than it had; its lines are
    spread over them by a hash of their original file and position, so a hot
    folder is written by several tasks instead of one, and every file stays
    near the target size.
    """
    size = (F.octet_length("line") + 1).cast("bigint")
    sizes = lines.groupBy(*PARTITIONS).agg(
        F.sum(size).alias("folder_bytes"), F.count_distinct("file_path").alias("files_now")
    )
    sizes = sizes.select(
        *[F.col(p).alias(f"folder_{p}") for p in PARTITIONS],
        F.least("files_now", F.ceil(F.col("folder_bytes") / target_bytes)).cast("int").alias("n_files"),
    )
    cond = None
    for p in PARTITIONS:
        term = F.col(p).eqNullSafe(F.col(f"folder_{p}"))
        cond = term if cond is None else cond & term
    sized = lines.join(sizes, cond, "inner").select(
        *PARTITIONS,
        "line",
        F.pmod(F.xxhash64("file_path", "line_no"), F.col("n_files")).alias("file_no"),
    )
    staged = files.staging_path(landing_path)
    (
        sized.repartition(*PARTITIONS, "file_no")
        .select(F.col("line").alias("value"), *PARTITIONS)
        .write.partitionBy(*PARTITIONS)
        .text(staged)
    )
    files.publish(spark, staged, landing_path)


def compact_landing_hours(spark: SparkSession, root: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Compact a copy of the landed lines and compare each folder before and after."""
    from quakelake.sources import landing_files

    lines = landing_lines(spark, root)
    folder = scratch_dir(spark, "compact_landing_hours")
    landing_path = f"{folder}/landing"
    compact(spark, lines, landing_path, target_bytes)
    before = lines.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("lines_before"), F.count_distinct("file_path").alias("files_before")
    )
    after = landing_files.read_keyed(spark, files.published(spark, landing_path)).groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("lines_after"), F.count_distinct("file_path").alias("files_after")
    )
    cond = None
    for p in PARTITIONS:
        term = before[p].eqNullSafe(after[p])
        cond = term if cond is None else cond & term
    joined = before.join(after, cond, "left")
    return joined.select(
        *[before[p] for p in PARTITIONS],
        "lines_before",
        F.coalesce("lines_after", F.lit(0)).alias("lines_after"),
        "files_before",
        F.coalesce("files_after", F.lit(0)).alias("files_after"),
    )
