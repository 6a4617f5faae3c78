"""Stored tables: layout by key, overwrite writes and versioned state folders.

Tables meant for keyed lookup are range-partitioned and sorted on their key
before writing, so Parquet min/max statistics let a lookup skip most files.
State that a job updates (for example applied delta files) is written as a
new numbered version beside the old one; a version counts only once its
``_SUCCESS`` marker exists, so a job stopped mid-write leaves the last
complete version in force and a rerun simply writes it again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from productgraph.session import shuffle_partitions


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_keyed(df: DataFrame, path: str, key: list[str] | None = None, lookups: Sequence[str] = (),
                folders: str | None = None) -> None:
    """Overwrite ``path`` with ``df``, range-partitioned and sorted on ``key`` when given.

    Columns in ``lookups`` get Parquet bloom filters, so a search for single
    values skips row groups although the table isn't sorted on them.  Each
    value of the column ``folders`` gets a folder, which a filter on it prunes.
    """
    if key:
        order = [folders, *key] if folders else key
        df = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order).sortWithinPartitions(*order)
    writer = df.write.mode("overwrite")
    if lookups:
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in lookups:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    (writer.partitionBy(folders) if folders else writer).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def versions(spark: SparkSession, root: str, parts: list[str]) -> list[int]:
    """The versions under ``root`` whose every part is complete, in ascending order."""
    if not path_exists(spark, root):
        return []
    fs, hpath = _fs(spark, root)
    found = []
    for status in fs.listStatus(hpath):
        m = re.fullmatch(r"v=(\d+)", status.getPath().getName())
        if m and status.isDirectory() and all(is_complete(spark, version_path(root, int(m.group(1)), p)) for p in parts):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version(spark: SparkSession, root: str, parts: list[str], below: int | None = None) -> int | None:
    """Highest complete version under ``root`` (under ``below`` if given), or None."""
    return max((v for v in versions(spark, root, parts) if below is None or v < below), default=None)


def version_path(root: str, version: int, part: str) -> str:
    return f"{root.rstrip('/')}/v={version:06d}/{part}"


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Digest of every file under ``paths``: name, length and modification time.

    Only file metadata is listed (on the driver, as any read does); a changed,
    added or removed file gives a new digest.
    """
    digest = hashlib.sha1()
    for path in paths:
        fs, hpath = _fs(spark, path)
        entries = []
        if fs.exists(hpath):
            files = fs.listFiles(hpath, True)
            while files.hasNext():
                st = files.next()
                entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        digest.update(f"{path}:{len(entries)}\n".encode("utf-8"))
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8"))
    return digest.hexdigest()[:16]


def materialized(spark: SparkSession, path: str, build: Callable[[], DataFrame], key: list[str] | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """The table stored at ``path``, building and storing it first unless a complete copy exists.

    A stopped build leaves no ``_SUCCESS`` marker, so the next call builds again.
    """
    if not is_complete(spark, path):
        write_keyed(build(), path, key)
    return read_stored(spark, path, schema)
