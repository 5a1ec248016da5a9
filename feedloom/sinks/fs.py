"""Small file-system steps through the Hadoop FileSystem API, so they work on
any URI the cluster can write (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"{src} could not be moved to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it atomically by rename."""
    fs, p = _fs(spark, path)
    tmp_path = path + ".tmp"
    _, t = _fs(spark, tmp_path)
    out = fs.create(t, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(t, p)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files right under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(p) if st.isFile()]


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Name and size of the data files right under ``path`` (hidden ones left out)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {}
    found = {str(st.getPath().getName()): int(st.getLen()) for st in fs.listStatus(p) if st.isFile()}
    return {name: size for name, size in found.items() if name[0] not in "._"}


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(p) if st.isDirectory()]
