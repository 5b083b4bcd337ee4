"""A versioned table store on plain Parquet folders.

Parquet has no MERGE and no transactions, so a table that changes (the account
table) is kept as numbered, immutable versions::

    <root>/<table>/v=00000000/part-*.parquet, _SUCCESS
    <root>/<table>/v=00000001/...

A job reads the newest version that has the ``_SUCCESS`` marker, which Spark's
file committer writes only after every task has committed, and writes its
result as a newer version. New versions are written to a folder of their own and
then renamed to the next free number, which only one of several writers can
take. ``update`` builds on that: a change that was made to a version that is no
longer the newest is made again, so no writer undoes another's. This needs a file
system whose rename never replaces a folder, as HDFS and shared mounts have.
A version left without the marker by a failure is never read, and the version
being read is never overwritten. Rewriting one explicit version (``overwrite=True``) is how a
replayed streaming micro-batch stays idempotent: batch ``n`` always reads
version ``n`` and writes version ``n + 1``.

Listing uses the Hadoop FileSystem of the session, so the root may be on any
file system the cluster reaches (HDFS, object stores, a shared mount).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_DIR = re.compile(r"^v=(\d{8})$")
SUCCESS_MARKER = "_SUCCESS"


class VersionedTable:
    """Numbered immutable versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    # -- file system helpers -------------------------------------------------
    def _fs_and_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._fs_and_path(path)
        return bool(fs.exists(jpath))

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def versions(self, complete_only: bool = True) -> list[int]:
        """Existing version numbers, ascending; by default only complete ones."""
        fs, jpath = self._fs_and_path(self.root)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            if not status.isDirectory():
                continue
            match = _VERSION_DIR.match(status.getPath().getName())
            if not match:
                continue
            version = int(match.group(1))
            if complete_only and not self._exists(f"{self.version_path(version)}/{SUCCESS_MARKER}"):
                continue
            found.append(version)
        return sorted(found)

    def latest_version(self, at_most: int | None = None) -> int | None:
        """The newest complete version (not above ``at_most`` when given).

        Markers are checked from the newest folder down, so usually only one
        is looked at however many versions exist.
        """
        for version in reversed(self.versions(complete_only=False)):
            if at_most is not None and version > at_most:
                continue
            if self._exists(f"{self.version_path(version)}/{SUCCESS_MARKER}"):
                return version
        return None

    # -- reads and writes ----------------------------------------------------
    def read(self, version: int | None = None) -> DataFrame:
        """Read one complete version, by default the newest."""
        if version is None:
            version = self.latest_version()
            if version is None:
                raise FileNotFoundError(f"no complete version under {self.root}")
        elif not self._exists(f"{self.version_path(version)}/{SUCCESS_MARKER}"):
            raise FileNotFoundError(f"version {version} of {self.root} is not complete")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(version))

    def read_all(self) -> DataFrame:
        """All rows of all complete versions, for tables whose versions are appended batches."""
        paths = [self.version_path(v) for v in self.versions()]
        if not paths:
            raise FileNotFoundError(f"no complete version under {self.root}")
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(*paths)

    def has_step(self, step: str) -> bool:
        """Whether a complete version was written by ``write_step`` for this step."""
        fs, pattern = self._fs_and_path(f"{self.root}/v=*/_step-{step}")
        return any(self._exists(f"{found.getPath().getParent().toString()}/{SUCCESS_MARKER}")
                   for found in fs.globStatus(pattern) or ())

    def _stage(self, df: DataFrame, *marks: str) -> str:
        """Write ``df`` to a new folder that no reader looks at, with empty files named ``marks``."""
        if self.schema is not None:
            df = df.select(*[f.name for f in self.schema.fields])
        staged = f"{self.root}/_staged-{uuid.uuid4().hex}"
        df.write.parquet(staged)
        for mark in marks:
            fs, path = self._fs_and_path(f"{staged}/{mark}")
            fs.create(path, False).close()
        return staged

    def _publish(self, staged: str, version: int) -> bool:
        """Rename a staged folder to a version; false when another writer has taken the number."""
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        source, target = hadoop.Path(staged), hadoop.Path(self.version_path(version))
        files = hadoop.FileContext.getFileContext(source.toUri(), sc._jsc.hadoopConfiguration())
        never_replace = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            files.rename(source, target, never_replace)
        except Py4JJavaError:
            if self._exists(self.version_path(version)):
                return False
            raise
        return True

    def _next_version(self) -> int:
        existing = self.versions(complete_only=False)
        return existing[-1] + 1 if existing else 0

    def _append(self, df: DataFrame, *marks: str) -> int:
        staged = self._stage(df, *marks)
        while not self._publish(staged, version := self._next_version()):
            pass
        return version

    def write_step(self, df: DataFrame, step: str) -> None:
        """Write ``df`` as the next free version, once per ``step``.

        The version carries the step's name, so a step that is repeated after its
        version was completed changes nothing. One that was interrupted has left no
        version and writes its own.
        """
        if not self.has_step(step):
            self._append(df, f"_step-{step}")

    def update(self, change: Callable[[DataFrame], DataFrame], initial: DataFrame | None = None,
               step: str | None = None) -> int:
        """Write ``change`` of the newest version as the next one, and return its number.

        If another writer was faster, its version is changed instead. An empty
        table starts from ``initial``. With ``step`` the version carries its name
        and that of the version it was made from (see ``step_base``).
        """
        while True:
            base, version = self.latest_version(), self._next_version()
            if base is None and initial is None:
                raise FileNotFoundError(f"no complete version under {self.root}")
            marks = () if step is None else (f"_step-{step}", f"_from-{base}")
            staged = self._stage(change(initial if base is None else self.read(base)), *marks)
            if self._publish(staged, version):
                return version
            fs, own = self._fs_and_path(staged)
            fs.delete(own, True)

    def step_base(self, step: str) -> int:
        """The version that ``update`` changed in this step."""
        fs, pattern = self._fs_and_path(f"{self.root}/v=*/_step-{step}")
        folder = fs.globStatus(pattern)[0].getPath().getParent().toString()
        fs, pattern = self._fs_and_path(f"{folder}/_from-*")
        return int(fs.globStatus(pattern)[0].getPath().getName().removeprefix("_from-"))

    def write(self, df: DataFrame, version: int | None = None, overwrite: bool = False) -> int:
        """Write ``df`` as a version and return its number.

        Without ``version`` the next number after every existing one (complete
        or not) is used, so no reader's version is touched. With an explicit
        ``version`` an existing folder is replaced only when ``overwrite`` is
        set; callers use that to make a replayed step rewrite its own output.
        """
        if version is None:
            return self._append(df)
        mode = "overwrite" if overwrite else "errorifexists"
        if self.schema is not None:
            df = df.select(*[f.name for f in self.schema.fields])
        df.write.mode(mode).parquet(self.version_path(version))
        return version
