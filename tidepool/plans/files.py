"""Small file-system steps on the cluster's shared storage (Hadoop FileSystem).

Only the Spark driver calls these, and only with a handful of paths per
micro-batch: partition markers, sink state and folder checks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file.

    The text goes to a temporary name, which then replaces ``path`` in one
    step, so a reader finds the old text or the new one, never a part.
    """
    fs, p = _fs(spark, path)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    part = jvm.org.apache.hadoop.fs.Path(f"{path}.part")
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(part), fs.makeQualified(p), how)


def read_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def read_json(spark: SparkSession, path: str, default: dict) -> dict:
    """The content of a small JSON file, or ``default`` if there is none."""
    return json.loads(read_text(spark, path)) if exists(spark, path) else default


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create or replace a small JSON file in one step."""
    write_text(spark, path, json.dumps(content, sort_keys=True))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist (idempotent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.create(p, True).close()


def touch_many(spark: SparkSession, paths: Iterable[str], threads: int = 16) -> int:
    """Create (or replace) many empty files, several at a time.

    The file system handle is looked up once; each file is one create call.
    Creating with overwrite makes a repeated call harmless.  On a local disk,
    where Hadoop would start a process for each file, Python creates them.
    """
    paths = list(paths)
    if not paths:
        return 0
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, paths[0])
    local = fs.getUri().getScheme() == "file"

    def one(path: str) -> None:
        if local:
            file = Path(re.sub("^file:(//[^/]*)?(?=/)", "", path))
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(b"")
        else:
            fs.create(jvm.org.apache.hadoop.fs.Path(path), True).close()

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(one, paths))
    return len(paths)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created moments ago (recursive).

    Only for scratch folders a job made itself in the same run, never for a
    path that came from an argument, a setting or the data.
    """
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a Hadoop glob pattern (empty when nothing matches)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [s.getPath().toString() for s in found]
