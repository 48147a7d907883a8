"""Small Hadoop FileSystem helpers, so paths work on HDFS, object stores and local disk."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def share_listing(spark: SparkSession) -> None:
    """Let ``spark`` look up many files in a few tasks, from now on.

    Spark gives each path a task of its own, up to 10,000, and starting one takes far longer than looking up a file.
    A file stream looks up its files in the session that started it for as long as it runs, so the setting stays.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(name, min(int(spark.conf.get(name)), 8 * spark.sparkContext.defaultParallelism))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files and folders that match ``pattern``, in order."""
    fs, p = _fs_and_path(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or ())


def publish_marker(spark: SparkSession, path: str, draft: str, text: str) -> None:
    """Create a marker file at once: readers see all of ``text`` or no file.

    It is written as ``draft`` and renamed. An existing marker raises ``FileExistsError``.
    """
    write_marker(spark, draft, text)
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p.getParent())
    if fs.exists(p) or not fs.rename(_fs_and_path(spark, draft)[1], p):
        raise FileExistsError(path)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (overwriting one of the same name)."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
