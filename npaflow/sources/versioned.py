"""Tables that are replaced by writing new versions, never by deleting.

A ``VersionedTable`` lives in one folder. Each write goes to a fresh,
uniquely named sub-folder, and only after the data is complete is a one-row
commit record appended under ``_commits``. Readers take, for every slot, the
latest committed version; unfinished writes are never seen.

Slots let one table hold several independently replaced parts:

* a single slot ("current") gives overwrite semantics: the latest version is
  the whole table, and nothing from earlier versions is visible;
* one slot per streaming micro-batch gives exactly-once appends: a batch that
  is re-run after a failure commits again under the same slot and replaces its
  earlier attempt instead of adding to it.

Several slots can also be committed together, by one record file: readers then see all
of them change at once, and a run that stops halfway changes none.

Versions are numbered, so that the latest one doesn't depend on any clock. Nothing is
ever removed, so a reader holding an older version keeps working.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)

CURRENT = "current"


class VersionedTable:
    """A folder of committed versions, readable as one DataFrame."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", read_options: dict | None = None, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.read_options = dict(read_options or {})
        self.schema = schema

    @property
    def commits_path(self) -> str:
        return posixpath.join(self.root, "_commits")

    def write(
        self,
        df: DataFrame,
        slot: str = CURRENT,
        partition_by: list[str] | None = None,
        configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``slot`` and commit it; returns the data path."""
        path = self.stage(df, slot, partition_by, configure)
        self.commit({slot: path})
        return path

    def stage(
        self,
        df: DataFrame,
        slot: str = CURRENT,
        partition_by: list[str] | None = None,
        configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None,
    ) -> str:
        """Write ``df`` for ``slot`` without committing it: readers don't see it yet. Returns the data path."""
        path = posixpath.join(self.root, "data", slot, uuid.uuid4().hex)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if configure is not None:
            writer = configure(writer)
        writer.format(self.fmt).save(path)
        return path

    def commit(self, paths: dict[str, str]) -> None:
        """Make staged data the latest version of its slots, all at once."""
        numbers = [v for v, _ in self._latest().values()]
        last = max((int(v[1:].split("-")[0]) for v in numbers if v.startswith("v")), default=0)
        version = f"v{last + 1:012d}-{uuid.uuid4().hex[:12]}"
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        records = self.spark.createDataFrame([(slot, version, path, now) for slot, path in paths.items()], _COMMIT_SCHEMA)
        records.coalesce(1).write.mode("append").parquet(self.commits_path)

    def _latest(self) -> dict[str, tuple[str, str]]:
        """Latest version and data path of every slot (a small metadata read)."""
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commits_path)
            rows = commits.groupBy("slot").agg(F.max(F.struct("version", "path")).alias("v")).select("slot", "v.*").collect()
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return {}
            raise
        return {r["slot"]: (r["version"], r["path"]) for r in rows}

    def latest_paths(self) -> dict[str, str]:
        """Latest committed data path of every slot."""
        return {slot: path for slot, (_, path) in self._latest().items()}

    def exists(self) -> bool:
        return bool(self.latest_paths())

    def read(self, slots: list[str] | None = None) -> DataFrame:
        """All committed slots (or the given ones), each at its latest version."""
        paths = self.latest_paths()
        if slots is not None:
            paths = {s: p for s, p in paths.items() if s in slots}
        if not paths:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read.format(self.fmt).options(**self.read_options)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        # Every version folder is a base path, so partition columns (year=...)
        # are discovered inside each one.
        return reader.load([paths[s] for s in sorted(paths)])
