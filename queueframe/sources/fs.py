"""File-system calls through Hadoop's FileSystem, so the same code runs on local disk,
HDFS or any store Spark is configured for.  Publication relies on ``rename`` of a
directory being atomic, which holds on local disk and HDFS."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that tasks find it without Spark's settings."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a path with wildcards matches anything."""
    fs, p = _fs(spark, pattern)
    return bool(fs.globStatus(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; false when ``src`` is gone, ``dst`` exists or the move failed."""
    fs, s = _fs(spark, src)
    d = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(d) or not fs.exists(s):
        return False
    return bool(fs.rename(s, d))


def rename_all(spark: SparkSession, moves: list[tuple[str, str]]) -> list[bool]:
    """``rename`` for many folders of one file system, several at a time; each says whether it moved."""
    if not moves:
        return []
    fs, _ = _fs(spark, moves[0][1])
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path  # looked up once: that takes longer than a rename
    for parent in {dst.rsplit("/", 1)[0] for _, dst in moves}:
        fs.mkdirs(new_path(parent))

    def move(folders: tuple[str, str]) -> bool:
        src, dst = map(new_path, folders)
        return not fs.exists(dst) and fs.exists(src) and bool(fs.rename(src, dst))

    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(move, moves))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small marker file (a stream id) unless it exists: written to a
    temporary name and renamed, so readers never see half a file and the first writer
    wins.  True when this call created it."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        return False
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_next(spark: SparkSession, folder: str, text: str) -> str:
    """Record a new version of a small pointer: ``folder/<n+1>``, written then renamed.

    Earlier versions stay, so a crash never leaves the pointer missing; readers take
    the highest number (``read_latest``).  Returns the name written.
    """
    names = [n for n in list_names(spark, folder) if n.isdigit()]
    name = f"{(max(int(n) for n in names) + 1) if names else 1:010d}"
    tmp = f"{folder}/_{name}.tmp"
    fs, p = _fs(spark, tmp)
    fs.mkdirs(p.getParent())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not rename(spark, tmp, f"{folder}/{name}"):
        raise RuntimeError(f"another writer recorded {folder}/{name} first")
    return name


def read_latest(spark: SparkSession, folder: str) -> str | None:
    names = [n for n in list_names(spark, folder) if n.isdigit()]
    return read_text(spark, f"{folder}/{max(names)}") if names else None
