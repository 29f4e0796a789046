"""Small Hadoop FileSystem checks (work on local, HDFS and object-store paths alike)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def stream_source(spark: SparkSession, folder: str, file_name: str) -> tuple[str, str]:
    """The directory to stream for a table stored as ``folder/file_name``, and its file-name filter.

    Spark streams directories. A table that is one is streamed itself; a table of a single file, or
    one that isn't there yet, is streamed through its folder."""
    path = f"{folder.rstrip('/')}/{file_name}"
    return (path, "*.parquet") if "*" not in file_name and is_directory(spark, path) else (folder, file_name)


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files directly under or below ``path`` (logs excluded)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return 0
    files = fs.listFiles(jpath, True)
    n = 0
    while files.hasNext():
        p = files.next().getPath()
        name = p.getName()
        if name.endswith(".parquet") and "_spark_metadata" not in p.toString():
            n += 1
    return n


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Callers name each file by its micro-batch, so a file is
    only ever rewritten by a re-run of the same batch, which writes the same content."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files directly under ``source`` into ``target``. Repeating an unfinished move completes it."""
    fs, jtarget = _fs_and_path(spark, target)
    for name in list_names(spark, source):
        if name.startswith(("_", ".")):
            continue
        jsource = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source.rstrip('/')}/{name}")
        if not fs.rename(jsource, jtarget):
            raise RuntimeError(f"cannot move {jsource} to {target}")


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only folders that they wrote themselves in the same run."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
