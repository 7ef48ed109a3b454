"""Tables that change by key: only the touched buckets are written, and the switch is atomic.

Rows lie in buckets by a hash of their key. A merge writes new versions of the
buckets that its changes touch and then a commit file, which names for every
bucket the version that counts. Readers follow the newest commit file, so they
see the table before or after a merge, never half of it, and a merge that stops
on the way leaves the old table. Each commit also lists the loads merged so
far, which makes repeating a load harmless. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "key_bucket"

# Current rows of the touched buckets (None before the first merge) and the
# changes, to the buckets' new rows.
Combine = Callable[[DataFrame | None, DataFrame], DataFrame]


class Loads:
    """Names of merged loads.

    Numbered names like ``feed-7`` are kept as spans of numbers, so those of a
    stream that runs for years stay one entry.
    """

    def __init__(self, spans: dict[str, list[list[int]]] | None = None):
        self.spans = spans or {}

    @staticmethod
    def _split(load: str) -> tuple[str, int]:
        """The key of a name's spans and its number. Keys of numbered names end in 0, others in no digit."""
        numbered = re.fullmatch(r"(.*?)(0|[1-9][0-9]*)", load, re.DOTALL)
        return (f"{numbered[1]}0", int(numbered[2])) if numbered else (load, 0)

    def __contains__(self, load: str) -> bool:
        key, number = self._split(load)
        return any(first <= number <= last for first, last in self.spans.get(key, []))

    def largest(self, prefix: str) -> int | None:
        """The largest number after ``prefix``, if there is any."""
        return max((last for _, last in self.spans.get(f"{prefix}0", [])), default=None)

    def with_loads(self, loads: Sequence[str]) -> Loads:
        """These names and those in ``loads``."""
        spans = dict(self.spans)
        for key, number in map(self._split, loads):
            joined = []
            for first, last in sorted([*spans.get(key, []), [number, number]]):
                if joined and first <= joined[-1][1] + 1:
                    joined[-1] = [joined[-1][0], max(last, joined[-1][1])]
                else:
                    joined.append([first, last])
            spans[key] = joined
        return Loads(spans)


class KeyedTable:
    """Rows under ``folder``, found by ``keys``.

    Rows that a merge leaves without ``id_column`` get a unique number there.
    ``buckets`` counts for a new table and should make buckets of some 100 MB.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str] = (),
                 id_column: str | None = None, buckets: int = 16):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.id_column = id_column
        self.buckets = buckets

    # ----------------------------------------------------------------- reading

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, *parts: str) -> list[str]:
        files, path = self._files(), self._path(*parts)
        return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []

    def _commit(self) -> dict | None:
        """The newest commit: its version, that of every bucket, the keys, loads and schema."""
        names = [n for n in self._names("commits") if n.endswith(".json")]
        if not names:
            return None
        stream = self._files().open(self._path("commits", max(names)))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def exists(self) -> bool:
        """True once a merge has been committed."""
        return self._commit() is not None

    def loads(self) -> Loads:
        """Names of the loads merged so far."""
        commit = self._commit()
        return Loads(commit["loads"] if commit else None)

    def version(self) -> int:
        """How many merges were committed."""
        commit = self._commit()
        return commit["version"] if commit else 0

    def bucket_folders(self) -> dict[int, str]:
        """Where each bucket's current rows lie."""
        commit = self._commit() or {"files": {}}
        return {int(b): self._bucket_folder(b, v) for b, v in commit["files"].items()}

    def _bucket_folder(self, bucket: int | str, version: int) -> str:
        return f"{self.folder}/rows/version={version}/{BUCKET}={bucket}"

    def _rows(self, commit: dict, buckets: Sequence[str]) -> DataFrame:
        schema = T.StructType.fromJson(commit["schema"])
        paths = [self._bucket_folder(b, commit["files"][b]) for b in buckets if b in commit["files"]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The current rows."""
        commit = self._commit()
        if commit is None:
            raise FileNotFoundError(f"nothing was merged into {self.folder} yet")
        return self._rows(commit, list(commit["files"]))

    # ----------------------------------------------------------------- merging

    def merge(self, changes: DataFrame, combine: Combine, loads: Sequence[str]) -> bool:
        """Merge ``changes``, which ``loads`` brought; False if all of them were merged before.

        ``combine`` gets the current rows of the touched buckets and the changes
        and returns all rows of these buckets; it must not change keys.
        """
        commit = self._commit()
        done = Loads(commit["loads"] if commit else None)
        if loads and all(load in done for load in loads):
            return False
        version = commit["version"] + 1 if commit else 1
        n = commit["buckets"] if commit else self.buckets
        changes = changes.persist()
        touched = [str(r[0]) for r in changes.select(self._bucket(n)).distinct().collect()]
        merged = combine(self._rows(commit, touched) if commit else None, changes)
        merged = merged.withColumn(BUCKET, self._bucket(n))
        if self.id_column:
            merged = self._with_ids(merged, n)
        merged.repartition(BUCKET).write.partitionBy(BUCKET).mode("overwrite").parquet(
            f"{self.folder}/rows/version={version}"
        )
        changes.unpersist()
        files = {b: v for b, v in (commit["files"] if commit else {}).items() if b not in touched}
        written = self._names("rows", f"version={version}")
        files |= {name.partition("=")[2]: version for name in written if name.startswith(BUCKET)}
        self._write_commit(
            {
                "version": version,
                "buckets": n,
                "keys": self.keys,
                "files": files,
                "loads": done.with_loads(loads).spans,
                "schema": merged.drop(BUCKET).schema.jsonValue(),
            }
        )
        return True

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``change`` to all rows and empty all earlier versions.

        For erasing values for good: whoever still reads an earlier version finds
        no rows. ``change`` must keep every row and its key.
        """
        before = self._commit()
        self.keys = before["keys"]
        empty = self.read().limit(0)
        self.merge(self.read(), lambda _, rows: change(rows), [])
        for version in range(1, before["version"] + 1):
            empty.write.mode("overwrite").parquet(f"{self.folder}/rows/version={version}")

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int").alias(BUCKET)

    def _with_ids(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Number rows without id: a bucket's ids leave its number when divided by ``buckets``.

        So ids are unique over the table though every bucket counts by itself.
        """
        key = F.col(self.id_column)
        bucket = Window.partitionBy(BUCKET)
        last = F.coalesce(F.max(key).over(bucket), F.col(BUCKET) + 1 - F.lit(buckets))
        place = F.row_number().over(bucket.orderBy(key.isNotNull(), *self.keys))
        return rows.withColumn(
            self.id_column, F.coalesce(key, last + F.lit(buckets) * place).cast("long")
        )

    def _write_commit(self, commit: dict) -> None:
        """Write the commit file under another name first: it appears whole or not at all."""
        files = self._files()
        name = f"{commit['version']:012d}"
        draft = self._path("commits", f"{name}.draft")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(commit).encode()))
        stream.close()
        if not files.rename(draft, self._path("commits", f"{name}.json")):
            raise OSError(f"version {commit['version']} of {self.folder} could not be committed")


def newer_rows(current: DataFrame | None, changes: DataFrame, key: str, order: str,
               kept: Sequence[str]) -> DataFrame:
    """One row per ``key``: the change where its ``order`` is larger, else the current row.

    ``changes`` has one row per key. Columns in ``kept`` stay as they are in the
    table and are NULL in new rows.
    """
    if current is None:
        return changes
    values = [c for c in changes.columns if c != key and c not in kept]
    newer = F.col(f"c.{order}").isNull() | (F.col(f"i.{order}") > F.col(f"c.{order}"))
    taken = F.coalesce(F.col(f"i.{order}").isNotNull() & newer, F.lit(False))
    both = current.alias("c").join(changes.alias("i"), key, "full_outer")
    chosen = {c: F.when(taken, F.col(f"i.{c}")).otherwise(F.col(f"c.{c}")) for c in values}
    chosen |= {c: F.col(f"c.{c}") for c in kept}
    return both.select(*[F.col(key) if c == key else chosen[c].alias(c) for c in changes.columns])
