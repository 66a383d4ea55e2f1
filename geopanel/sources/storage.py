"""Stage-once outputs and numbered versions of a table on shared storage.

Spark's file committer writes a ``_SUCCESS`` marker only after every task's
output has been committed.  A folder with the marker is a complete result; a
folder without it is what a stopped job left behind and is ignored.

Nothing here deletes or overwrites: every write goes to a folder that does
not exist yet.  A table is kept as numbered versions, ``{path}/_version-N-<id>``,
and readers take the complete version with the highest number.  Spark skips
names with a leading underscore, so a plain read of ``{path}`` never mixes
versions; ``Snapshots(spark, path).current()`` names the folder to read plainly.  Replacing a
table writes the next number; a stopped write leaves the previous version
current and a rerun writes the same step again under a fresh name.  Old and
partial versions stay where they are for whoever manages the storage.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"
_VERSION = re.compile(r"_version-(\d+)-[0-9a-f]+")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def read_output(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None,
                **options) -> DataFrame:
    reader = spark.read.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def write_new(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
              **options) -> None:
    """Write ``df`` to ``path``, which must not exist yet; the marker
    appears only on success.  Existing data is never replaced."""
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


class Snapshots:
    """Numbered complete versions of one table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None, schema: str | None = None, **options):
        self.spark, self.path = spark, path.rstrip("/")
        self.fmt, self.partition_by, self.schema, self.options = fmt, partition_by, schema, options

    def _complete(self) -> dict[int, str]:
        found: dict[int, str] = {}
        for name in sorted(list_children(self.spark, self.path)):
            m = _VERSION.fullmatch(name)
            if m and is_complete(self.spark, f"{self.path}/{name}"):
                found.setdefault(int(m.group(1)), f"{self.path}/{name}")
        return found

    def complete(self) -> list[int]:
        return sorted(self._complete())

    def latest(self) -> int | None:
        seqs = self.complete()
        return seqs[-1] if seqs else None

    def folder(self, seq: int) -> str | None:
        """The folder of complete version ``seq`` (None if there is none)."""
        return self._complete().get(seq)

    def current(self) -> str | None:
        """The folder that holds the table now; any Spark reader can open it."""
        return self.folder(self.latest() or 0)

    def made_from(self, source: str) -> bool:
        """Whether the current version was written with this ``source``."""
        folder = self.current()
        return folder is not None and folder.rpartition("-")[2].startswith(source)

    def read(self, seq: int | None = None) -> DataFrame | None:
        seq = self.latest() if seq is None else seq
        folder = self.folder(seq) if seq is not None else None
        if folder is None:
            return None
        return read_output(self.spark, folder, self.fmt, self.schema, **self.options)

    def read_each(self, last: int | None = None, only: list[int] | None = None) -> DataFrame | None:
        """One complete folder of every version (up to ``last``, or of those in
        ``only``), read together (for tables kept as a series of parts, one per step)."""
        folders = [folder for seq, folder in self._complete().items()
                   if (last is None or seq <= last) and (only is None or seq in only)]
        if not folders:
            return None
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.load(folders)

    def write(self, df: DataFrame, seq: int, source: str = "") -> DataFrame:
        """Write version ``seq`` to a fresh folder and read it back.

        ``source`` is a hexadecimal text that says what the version was made
        from (see ``inputs_key``).
        """
        folder = f"{self.path}/_version-{seq:08d}-{source}{uuid.uuid4().hex[:12]}"
        write_new(df, folder, self.fmt, self.partition_by, **self.options)
        return read_output(self.spark, folder, self.fmt, self.schema, **self.options)

    def replace(self, df: DataFrame, source: str = "") -> DataFrame:
        """Make ``df`` the current table: write the next version."""
        return self.write(df, (self.latest() or 0) + 1, source)


def inputs_key(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """A short key of the files under ``paths`` and of ``settings``.

    It changes when a file is added, removed or written anew.  Only names,
    sizes and times are read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((*state, *settings)).encode()).hexdigest()[:16]


def materialize(spark: SparkSession, build: Callable[[], DataFrame], path: str, refresh: bool = False,
                fmt: str = "parquet", partition_by: list[str] | None = None, source: str = "", **options) -> DataFrame:
    """Reuse the complete output kept at ``path``, or build, write and read it.

    ``refresh`` builds a new version even when a complete one exists, and so
    does a ``source`` other than the one it was made from.
    Reading the written copy back cuts the lineage, so later stages neither
    recompute the stage nor depend on the executors that built it.
    """
    versions = Snapshots(spark, path, fmt, partition_by, **options)
    if refresh or not versions.made_from(source):
        return versions.replace(build(), source)
    return versions.read()
