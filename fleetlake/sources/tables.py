"""Rewriting a catalog table in place: write a new version, then swap its location.

A rewrite never touches the files readers are using. The new rows are written to a
new directory beside the table's data, and the catalog table is pointed at it with
``ALTER TABLE ... SET LOCATION``: one metadata change, so a reader by name sees either
the old files or the new ones, never a mix. Old versions are left in place for readers
still holding them; nothing outside the version directories this library wrote is
removed.

Landing goes on writing to the directory that a table was first registered for. Each
version therefore lists the files of that directory it covers, under ``_covered``, and
``take_in_new_files`` adds the rows of newer ones.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import join_path, new_work_dir
from fleetlake.sources import fs

# Aim for data files of about this size when rewriting.
TARGET_FILE_BYTES = 256 * 1024 * 1024
# A task that merges small files opens about this many at most.
FILES_PER_TASK = 4096


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared work folder, and read from there."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def location(spark: SparkSession, name: str) -> str:
    """Current location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"table {name} has no location")


def new_version_dir(versions_root: str) -> str:
    return join_path(versions_root, f"v-{uuid.uuid4().hex[:12]}")


def swap_location(spark: SparkSession, name: str, new_location: str) -> None:
    """Point ``name`` at ``new_location`` in one catalog update and refresh cached metadata."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(name)


def files_for(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many files of about ``target_bytes`` the data under ``path`` fills (at least 1)."""
    jfs, jpath = fs._fs_and_path(spark, path)
    size = jfs.getContentSummary(jpath).getLength()
    return max(1, math.ceil(size / target_bytes))


def _covered(spark: SparkSession, version: str) -> set[str] | None:
    """The source files that a version covers, or None for a directory that isn't one."""
    folder = join_path(version, "_covered")
    if not fs.exists(spark, folder):
        return None
    texts = [fs.read_text(spark, join_path(folder, name)) or "" for name in fs.list_names(spark, folder) if not name.startswith(".")]
    return {line for text in texts for line in text.splitlines()}


def take_in_new_files(spark: SparkSession, name: str, source: str) -> int:
    """Add to table ``name`` the rows of files that landed in ``source`` since its version was written.

    The rows are written aside, with the list of their files, and then moved into the
    version. A run that stops on the way is completed by the next. Returns how many files
    were new."""
    version = location(spark, name)
    covered = _covered(spark, version)
    if covered is None:  # the table still reads the source itself
        return 0
    arriving = join_path(version, "_arriving")
    rows = spark.read.schema(spark.table(name).schema).parquet(source)
    unfinished = [n for n in fs.list_names(spark, arriving) if fs.exists(spark, join_path(arriving, n, "files"))
                  and not fs.exists(spark, join_path(version, "_covered", n))]
    seen = covered | {line for n in unfinished for line in (fs.read_text(spark, join_path(arriving, n, "files")) or "").splitlines()}
    new = sorted(set(rows.inputFiles()) - seen)
    if new:
        unfinished.append(uuid.uuid4().hex[:12])
        here = join_path(arriving, unfinished[-1])
        spark.read.schema(rows.schema).parquet(*new).write.parquet(join_path(here, "rows"))
        fs.write_text(spark, join_path(here, "files"), "\n".join(new))
    for n in unfinished:
        fs.move_files(spark, join_path(arriving, n, "rows"), version)
        fs.write_text(spark, join_path(version, "_covered", n), fs.read_text(spark, join_path(arriving, n, "files")) or "")
    return len(new)


def rewrite(spark: SparkSession, name: str, rows: DataFrame, versions_root: str) -> str:
    """Write ``rows``, made from table ``name``, as its new version and swap the table to it.

    ``rows`` is written in full before the swap; if the write fails the table is
    unchanged. Returns the new location."""
    target = new_version_dir(versions_root)
    covered = _covered(spark, location(spark, name))
    if covered is None:
        covered = set(rows.sparkSession.table(name).inputFiles())  # as that session listed them for ``rows``
    rows.write.mode("errorifexists").parquet(target)
    fs.write_text(spark, join_path(target, "_covered", "first"), "\n".join(sorted(covered)))
    swap_location(spark, name, target)
    return target


def _merging_session(spark: SparkSession, target_bytes: int) -> SparkSession:
    """A session like ``spark`` in which each task of a scan reads about ``target_bytes`` of stored data."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    session.conf.set("spark.sql.files.maxPartitionBytes", target_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", target_bytes // FILES_PER_TASK)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


def compact(spark: SparkSession, name: str, versions_root: str,
            target_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite table ``name`` into files of about ``target_bytes`` without changing its rows.

    Each task reads the stored files that make up one new file and writes it. Nothing is
    shuffled: whole rows take several times the room of stored columns, and rows that
    are dealt out anew compress worse."""
    return rewrite(spark, name, _merging_session(spark, target_bytes).table(name), versions_root)


def data_file_count(spark: SparkSession, name: str) -> int:
    return fs.count_data_files(spark, location(spark, name))
