"""Reading landed JSON-lines files back, in either folder layout.

Landing folders are written as ``partition_0=2026/partition_1=04/...`` by
Spark, while an external delivery service lands bare ``2026/04/07/08``
folders. Both read back to the same rows: the line text plus the four folder
levels as zero-padded strings (never inferred as numbers, which would turn
'04' into 4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = ("partition_0", "partition_1", "partition_2", "partition_3")

_KEYED_SCHEMA = "value string, " + ", ".join(f"{p} string" for p in PARTITIONS)
_LINES_SCHEMA = "line string, " + ", ".join(f"{p} string" for p in (*PARTITIONS, "file_path"))

# year/month/day/hour folders right under the landing root.
_BARE_LAYOUT = r"/([^/=]+)/([^/=]+)/([^/=]+)/([^/=]+)/[^/]+$"


def read_keyed(spark: SparkSession, path: str, *more: Column) -> DataFrame:
    """Lines under ``partition_k=value`` folders, with the levels kept as text; none when nothing has landed.
    ``more`` columns may come from the files' metadata."""
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{PARTITIONS[0]}=*")
    if not folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders):
        return spark.createDataFrame([], _LINES_SCHEMA)
    df = spark.read.schema(_KEYED_SCHEMA).option("lineSep", "\n").text(path)
    return df.select(F.col("value").alias("line"), *PARTITIONS, F.col("_metadata.file_path").alias("file_path"), *more)


def read_bare(spark: SparkSession, path: str) -> DataFrame:
    """Lines under bare ``yyyy/MM/dd/HH`` folders (any depth below ``path``)."""
    df = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    file_path = F.col("_metadata.file_path")
    return df.select(
        F.col("value").alias("line"),
        *[F.regexp_extract(file_path, _BARE_LAYOUT, i + 1).alias(p) for i, p in enumerate(PARTITIONS)],
        file_path.alias("file_path"),
    )
