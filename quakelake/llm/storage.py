"""What the operators share: library code on the workers, and tables kept in shared storage."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

import quakelake
from quakelake.session import scratch_dir
from quakelake.sinks.files import discard

_shipped: set[str] = set()

# Lets Spark remove the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ship_library(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application.

    Functions then travel by name, and what a worker has learnt (a loaded
    tokenizer, the ids of known words) stays with it from task to task.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = os.path.dirname(quakelake.__file__)
    archive = os.path.join(tempfile.mkdtemp(prefix="quakelake-package-"), "quakelake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


class StoredTable:
    """A table this run wrote under the cluster's shared checkpoint folder.

    Reading it back cuts the lineage: a lost executor costs a re-read of
    files, not a recomputation. The shuffle files behind it go as soon as it is
    written. ``drop`` removes the table's own files once they are no longer needed.
    """

    def __init__(self, spark: SparkSession, df: DataFrame, purpose: str):
        self.spark = spark
        self.path = f"{scratch_dir(spark, purpose)}/rows"
        before = spark.conf.get(_CLEANUP)
        spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(self.path)
        finally:
            spark.conf.set(_CLEANUP, before)
        self.rows = spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        discard(self.spark, self.path)


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to shared storage and read back."""
    return StoredTable(spark, df, purpose).rows
