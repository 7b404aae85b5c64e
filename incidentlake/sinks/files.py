"""File-system steps of the jobs: existence, markers, locks and cleanup.

They go through Hadoop's FileSystem API of the running session, so the same
code works on local disks, HDFS and object stores. Paths are the ones the jobs
themselves create; nothing here deletes a path it did not make.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Paths of a folder's entries; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [str(s.getPath().toString()) for s in fs.listStatus(p)] if fs.exists(p) else []


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, failing if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class RunLock:
    """One run at a time: an exclusively created lock file beside the outputs.

    ``fs.create(path, overwrite=False)`` fails when the file exists, so two runs
    cannot both take the lock. The run that made the file removes it.
    """

    def __init__(self, spark: SparkSession, path: str, owner: str):
        self.spark, self.path, self.owner = spark, path, owner

    def __enter__(self):
        try:
            write_marker(self.spark, self.path, self.owner)
        except Exception as exc:
            raise RuntimeError(f"another run holds {self.path}: {read_marker(self.spark, self.path)}") from exc
        return self

    def __exit__(self, *exc):
        if read_marker(self.spark, self.path) == self.owner:
            remove_tree(self.spark, self.path)
        return False
