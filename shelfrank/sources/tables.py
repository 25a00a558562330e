"""Parquet tables with atomic replace, append and upsert operations.

Every write goes to a new numbered directory that becomes visible only once its commit marker exists. Nothing is
overwritten, renamed or deleted, so an interrupted job leaves the previous snapshot readable, even on object stores::

    lists/commit=00000001-full-3f9a/          superseded by the next commit, so its Parquet files may be expired
    lists/commit=00000002-full-77c1/
    lists/commit=00000003-delta-2014-06-26/

Concurrent writers to the same table are not supported.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shelfrank.scratch import new_scratch_path, create_summary_df
from shelfrank.sources import files

COMMIT_MARKER = "_COMMITTED"
METADATA_FILE = "_notes.json"
FULL, DELTA = "full", "delta"
DELTAS_BEFORE_COMPACTION = 24


class MergeSpec(NamedTuple):
    """Rules for merging rows with the same ``key`` in a keyed table.

    ``combine`` maps column names to SQL aggregate expressions. All other columns use last-write-wins semantics.
    """

    key: Sequence[str]
    combine: Mapping[str, str] = {}

    def apply(self, df: DataFrame) -> DataFrame:
        """Merge to one row per key. ``df`` must include the ``commit`` column."""
        value_columns = [
            name for name in df.columns if name not in (*self.key, "commit")
        ]
        aggregates = [
            expr(self.combine.get(name, f"max_by({name}, commit)")).alias(name)
            for name in value_columns
        ]
        return df.groupBy(*self.key).agg(*aggregates)


class Commit(NamedTuple):
    """A completed write: its directory, kind (full or delta) and batch id."""

    folder: str
    kind: str
    batch: str


class VersionedFolder:
    """A directory of numbered commits that can contain files of any format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        pattern = re.compile(
            rf"(.*/commit=\d+-({FULL}|{DELTA})-([^/]*))/{COMMIT_MARKER}"
        )
        markers = files.glob(self.spark, f"{self.path}/commit=*/{COMMIT_MARKER}")
        return [Commit(*pattern.fullmatch(marker).groups()) for marker in markers]

    def find(self, batch: str) -> str | None:
        """Return the commit directory for a batch, or ``None`` if it has not been committed."""
        markers = files.glob(
            self.spark,
            f"{self.path}/commit=*-{{{FULL},{DELTA}}}-{batch}/{COMMIT_MARKER}",
        )
        return markers[-1].removesuffix(f"/{COMMIT_MARKER}") if markers else None

    def notes(self, commit_dir: str) -> dict:
        """Read a commit's metadata."""
        return json.loads(files.read_text(self.spark, f"{commit_dir}/{METADATA_FILE}"))

    @contextmanager
    def commit(self, kind: str, batch: str | None, metadata: dict) -> Iterator[str]:
        """Yield a new directory to write to, and commit it if the block exits without an error."""
        existing_dirs = files.glob(self.spark, f"{self.path}/commit=*")
        version = (
            int(re.search(r"commit=(\d+)[^/]*$", existing_dirs[-1])[1]) + 1
            if existing_dirs
            else 1
        )
        commit_dir = f"{self.path}/commit={version:08d}-{kind}-{batch or uuid4().hex}"
        yield commit_dir
        files.write_text(
            self.spark,
            f"{commit_dir}/{METADATA_FILE}",
            json.dumps(metadata, default=str),
        )
        files.write_text(self.spark, f"{commit_dir}/{COMMIT_MARKER}", "")

    def reuse_or_write(
        self, identity: dict, write_fn: Callable[[str], object]
    ) -> tuple[str, bool]:
        """Return (commit directory, cache hit) for the cache key ``identity``, calling ``write_fn`` on a miss."""
        digest = hashlib.sha256(
            json.dumps(identity, sort_keys=True, default=str).encode()
        ).hexdigest()[:32]
        if cached_dir := self.find(digest):
            return cached_dir, True
        with self.commit(FULL, digest, identity) as commit_dir:
            write_fn(commit_dir)
        return commit_dir, False


class Table(VersionedFolder):
    """A table whose current snapshot is its latest full commit plus all subsequent deltas.

    Args:
        partition_by: Partition columns, which allow each partition to be read independently.
        merge: Makes this a keyed, merge-on-read table: appends become upserts whose cost scales with the batch rather
            than the table. The spec is stored in the commit metadata, so readers do not need to supply it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        merge: MergeSpec | None = None,
    ):
        super().__init__(spark, path)
        self.partition_by = partition_by
        self.merge = merge

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self.commits())

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return them reloaded from storage."""
        return self.read_commits([self._write(df, FULL, None)]).drop("commit")

    def append(
        self, df: DataFrame, batch: str | None = None, sources: Sequence[str] = ()
    ) -> None:
        """Append rows (at most one per key in a keyed table) and record their ``sources``. Idempotent per ``batch`` id."""
        if batch is not None and self.find(batch):
            return
        self._write(df, DELTA, batch, sources)
        if self.merge and len(self._current()) > DELTAS_BEFORE_COMPACTION:
            self.replace(self.read())

    def read(self, if_absent: str | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        If there are no commits, return an empty DataFrame with the ``if_absent`` schema, or raise if none is given.
        """
        commit_dirs = [commit.folder for commit in self._current()]
        if not commit_dirs:
            if if_absent is None:
                raise FileNotFoundError(f"nothing has been committed to {self.path}")
            return create_summary_df(self.spark, [], if_absent)
        df = self.read_commits(commit_dirs)
        merge_spec = self.notes(commit_dirs[-1])["merge"]
        return (
            MergeSpec(*merge_spec).apply(df)
            if merge_spec and len(commit_dirs) > 1
            else df.drop("commit")
        )

    def sources(self) -> set[str]:
        """Return the sources recorded in the current snapshot's commit metadata."""
        return {
            source
            for commit in self._current()
            for source in self.notes(commit.folder).get("sources", ())
        }

    def read_appended(self) -> DataFrame | None:
        """Read the unmerged deltas since the last full commit, or return ``None`` if there are none."""
        delta_dirs = [
            commit.folder for commit in self._current() if commit.kind == DELTA
        ]
        return self.read_commits(delta_dirs).drop("commit") if delta_dirs else None

    def read_commits(self, commit_dirs: list[str]) -> DataFrame:
        """Read the given commits without merging, adding a ``commit`` column that sorts in write order."""
        schema = StructType.fromJson(self.notes(commit_dirs[-1])["schema"]).add(
            "commit", "string"
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*commit_dirs)
            .select(*schema.names)
        )

    def _write(
        self, df: DataFrame, kind: str, batch: str | None, sources: Sequence[str] = ()
    ) -> str:
        metadata = {
            "schema": df.schema.jsonValue(),
            "merge": self.merge,
            "sources": sources,
        }
        with self.commit(kind, batch, metadata) as commit_dir:
            df.write.partitionBy(*self.partition_by).parquet(commit_dir)
        return commit_dir

    def _current(self) -> list[Commit]:
        commits = self.commits()
        last_full_index = max(
            (index for index, commit in enumerate(commits) if commit.kind == FULL),
            default=0,
        )
        return commits[last_full_index:]


class Workspace:
    """The root directory for a job's output and for artifacts from earlier runs.

    If ``root`` is omitted, a new directory under ``spark.checkpoint.dir`` is used, so no state is shared between runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        merge: MergeSpec | None = None,
    ) -> Table:
        """Return the named :class:`Table` in this workspace."""
        return Table(self.spark, self.path(name), partition_by, merge)

    def folder(self, name: str) -> VersionedFolder:
        """Return a versioned directory for an artifact with multiple files or tables, such as a model."""
        return VersionedFolder(self.spark, self.path(name))
