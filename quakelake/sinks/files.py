"""File-system steps of a publish: staged directories, swaps and run locks.

Every path goes through Hadoop's ``FileSystem`` of the session, so the same
code works on local disk, HDFS or an object-store connector. Only staging
folders and lock files this library created in the same run are deleted.
"""

from __future__ import annotations

import os
import socket
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


_POINTER = "_current"
_published_here: dict[str, list[str]] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def staging_path(destination: str) -> str:
    """A fresh version folder of ``destination``, which no reader sees before it is published."""
    return f"{destination.rstrip('/')}/versions/{uuid.uuid4().hex}"


def published(spark: SparkSession, destination: str) -> str | None:
    """The folder that holds the rows last published at ``destination``; None when nothing was."""
    fs, pointer = _fs(spark, f"{destination.rstrip('/')}/{_POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        version = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return f"{destination.rstrip('/')}/versions/{version}"


def publish(spark: SparkSession, staged: str, destination: str) -> None:
    """Make the fully written version ``staged`` the content of ``destination``.

    A small pointer file names the current version and is replaced in one
    atomic rename, so readers see the old rows or the new ones at any moment,
    and a run that fails before the rename changes nothing. Of the versions
    that this process published, all but the last two are removed: a reader may
    still be busy with the one before. Versions of other runs are left to the
    table's owner.
    """
    jvm = spark._jvm
    root = destination.rstrip("/")
    fs, fresh = _fs(spark, f"{root}/{_POINTER}.{uuid.uuid4().hex}")
    stream = fs.create(fresh, False)
    stream.write(bytearray(staged.rsplit("/", 1)[1].encode()))
    stream.close()
    switch_pointer(spark, fresh, jvm.org.apache.hadoop.fs.Path(f"{root}/{_POINTER}"))
    made = _published_here.setdefault(root, [])
    made.append(staged)
    while len(made) > 2:
        discard(spark, made.pop(0))


def switch_pointer(spark: SparkSession, fresh, pointer) -> None:
    """Rename ``fresh`` over ``pointer`` in one step."""
    rename = getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark._jsc.hadoopConfiguration()
    fs = pointer.getFileSystem(conf)
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    context.rename(fs.makeQualified(fresh), fs.makeQualified(pointer), options)


def move(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a complete folder to ``target``, which must not exist."""
    fs, to = _fs(spark, target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(_fs(spark, staged)[1], to):
        raise OSError(f"could not move {staged} to {target}")


def discard(spark: SparkSession, staged: str) -> None:
    """Remove a staging directory this run created."""
    fs, p = _fs(spark, staged)
    if fs.exists(p):
        fs.delete(p, True)


class RunLocked(RuntimeError):
    """Another run holds the lock of the destination."""


@contextmanager
def run_lock(spark: SparkSession, destination: str):
    """Allow one active run per destination: an exclusive lock file next to it.

    The file names the host, process and start of its run. If that run died,
    delete the file to release the lock.
    """
    fs, p = _fs(spark, f"{destination.rstrip('/')}.lock")
    try:
        stream = fs.create(p, False)
    except Exception as exc:
        raise RunLocked(f"a run of {destination} is already active") from exc
    stream.write(bytearray(f"{socket.gethostname()} {os.getpid()} {time.strftime('%FT%TZ', time.gmtime())}".encode()))
    stream.close()
    try:
        yield
    finally:
        fs.delete(p, False)
