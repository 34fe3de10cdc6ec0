"""Small file-system operations through Hadoop's FileSystem API.

They work on any store Spark can write to (local disks, HDFS, object stores)
and move no data through Python: only names and empty marker files.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fails if it exists, on stores that can tell."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def move_new(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a file to a name that is still free; False if the name is taken."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, dst)
    target = fs.makeQualified(target)
    fs.mkdirs(target.getParent())
    kinds = jvm.org.apache.hadoop.fs.Options.Rename
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(_fs(spark, src)[1]), target, spark.sparkContext._gateway.new_array(kinds, 0))
        return True
    except Py4JJavaError:
        if fs.exists(target):
            return False
        raise


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def total_bytes(spark: SparkSession, uris: list[str]) -> int:
    """Size of all files; ``uris`` are escaped as ``DataFrame.inputFiles`` returns them."""
    jvm = spark.sparkContext._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)) for uri in uris]
    if not paths:
        return 0
    fs = paths[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(fs.getFileStatus(path).getLen() for path in paths)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    return bool(fs.rename(p, q))


def files_matching(spark: SparkSession, folder: str, prefix: str, suffix: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = str(status.getPath().getName())
        if name.startswith(prefix) and name.endswith(suffix):
            out.append(str(status.getPath().toString()))
    return sorted(out)


def delete_own_if_empty(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself, unless something lies in it by now."""
    fs, p = _fs(spark, path)
    if not list_names(spark, path):
        fs.delete(p, False)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (temporary write folders only)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
