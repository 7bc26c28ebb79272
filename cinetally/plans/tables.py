"""Publishing tables so that readers see each change wholly or not at all.

Without a transactional table format on the classpath, a published table is a folder of data that
is written once, and one small file per commit that names the current data. Readers only follow
commits, so a crashed write is invisible.

All file-system calls are metadata operations on the driver through Hadoop's FileSystem API, so the
same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.session import library_defaults

# Batches between merges of a table's changed rows, which bound what its readers scan.
FOLD_EVERY = 50
# What this process wrote to each keyed table (folders and commit files), and what of it was
# replaced by the last merge.
_WRITTEN: dict[str, set[str]] = {}
_REPLACED: dict[str, set[str]] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Free the space of a folder that ``scratch_dir`` made, once nothing reads it any more."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)


def write_by_time(rows: DataFrame, path: str, mode: str = "errorifexists",
                  partition: str | None = None) -> None:
    """Write rows whose times mostly rise step by step, as those of a movie's windows do. Times are
    stored as differences, which takes a small part of the space, and rows are not sorted by
    ``partition`` first, which would take a copy of all of them."""
    times = [f.name for f in rows.schema if isinstance(f.dataType, T.TimestampType)]
    writer = rows.write.mode(mode).option("parquet.writer.version", "PARQUET_2_0").options(
        **{f"parquet.enable.dictionary#{name}": "false" for name in times})
    with library_defaults(rows.sparkSession, "spark.sql.parquet.outputTimestampType",
                          "spark.sql.maxConcurrentOutputFileWriters"):
        (writer.partitionBy(partition) if partition else writer).parquet(path)


class KeyedTable:
    """A published table that batches and upkeep jobs change row by row, read by key.

    Rows lie in folders that are written once, ``data/<version>/``, and each holds the full current
    row of every key it changed. A small file per commit, ``commits/<version>.json``, names the
    folders that make up the table, by UTC date if the table has a time column. So readers see a
    commit wholly or not at all, open one such file however many batches there were, and skip the
    dates they don't need. ``fold`` merges the folders of a date once there are several; dates that
    got no rows since are left alone.

    A version is the number of batches so far and a step: 0 for a batch, more for later changes. Publishing a
    batch that is committed already changes nothing. One job writes at a time. It removes the
    folders that its own process wrote, one ``fold`` after another one has replaced them, so that
    readers have that long to finish. ``outdated`` lists what earlier processes left.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str,
                 time: str | None = None):
        self.spark, self.root, self.keys, self.schema, self.time = spark, root, keys, schema, time
        self.written = _WRITTEN.setdefault(root, set())
        self.replaced = _REPLACED.setdefault(root, set())

    def _hadoop_path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join((self.root, *parts)))

    def _names(self, *parts: str) -> list[str]:
        path = self._hadoop_path(*parts)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        return sorted(f.getPath().getName() for f in fs.listStatus(path))

    def _commits(self) -> list[str]:
        return [n for n in self._names("commits") if n.endswith(".json")]

    def _state(self) -> tuple[tuple[int, int], dict[str, list[str]]]:
        """The newest version, and the folders of each date ('' without a time column)."""
        commits = self._commits()
        if not commits:
            return (0, 0), {}
        path = self._hadoop_path("commits", commits[-1])
        file = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        finally:
            file.close()
        batches, step = commits[-1].removesuffix(".json").split("-")
        return (int(batches), int(step)), json.loads(text)

    def _commit(self, version: tuple[int, int], folders: dict[str, list[str]]) -> None:
        name = "%012d-%04d.json" % version
        target, draft = self._hadoop_path("commits", name), self._hadoop_path(
            "commits", f"_{uuid.uuid4().hex}")
        fs = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(folders, sort_keys=True).encode()))
        out.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another job committed {name} to {self.root}")
        self.written.add(f"commits/{name}")

    def _write(self, rows: DataFrame, version: tuple[int, int]) -> dict[str, str]:
        """Write rows to a new folder; returns it for each date that has rows."""
        folder = "%012d-%04d-" % version + uuid.uuid4().hex[:8]
        path = f"{self.root}/data/{folder}"
        self.written.add(f"data/{folder}")
        if not self.time:
            rows.write.parquet(path)
            return {"": folder}
        day = F.date_from_unix_date(F.floor(F.unix_seconds(self.time) / 86400).cast("int"))
        write_by_time(rows.withColumn("_date", day), path, partition="_date")
        return {n.removeprefix("_date="): folder for n in self._names("data", folder)
                if n.startswith("_date=")}

    def _rows(self, folders: dict[str, list[str]]) -> DataFrame:
        paths = [f"{self.root}/data/{f}" + (f"/_date={date}" if date else "")
                 for date, own in folders.items() for f in own]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _current(self, folders: dict[str, list[str]]) -> DataFrame:
        """The newest row of each key. Rows of a date's first folder stay unless a later one has their
        key, so a few changes to a long date are looked up rather than grouped with all its rows."""
        several = {d: own for d, own in folders.items() if len(own) > 1}
        rows = self._rows({d: own for d, own in folders.items() if d not in several})
        if not several:
            return rows
        changed = self._rows({d: own[1:] for d, own in several.items()})
        if any(len(own) > 2 for own in several.values()):
            values = [c for c in changed.columns if c not in self.keys]
            version = F.regexp_extract("_metadata.file_path", "/data/([^/]+)/", 1).alias("_version")
            changed = (changed.select("*", version).groupBy(*self.keys)
                       .agg(F.max(F.struct("_version", *values)).alias("_row"))
                       .select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
                       .select(rows.columns))
        kept = self._rows({d: own[:1] for d, own in several.items()}).join(
            changed.select(self.keys), self.keys, "left_anti").select(rows.columns)
        merged = kept.union(changed)
        return merged if len(several) == len(folders) else rows.union(merged)

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """The newest row of each key, of these dates or of all."""
        folders = self._state()[1]
        return self._current(folders if dates is None else
                             {d: folders[d] for d in sorted(set(dates)) if d in folders})

    def added(self, dates: Iterable[str], before: int | None = None) -> DataFrame:
        """Rows of these dates as written, by all batches or by those before ``before``. For tables
        whose rows never change."""
        folders = self._state()[1]
        return self._rows({d: [f for f in folders.get(d, ())
                               if before is None or f < "%012d" % (before + 1)]
                           for d in sorted(set(dates))})

    @property
    def batches(self) -> int:
        """How many batches are committed."""
        return self._state()[0][0]

    def publish(self, rows: DataFrame, batch: int) -> tuple[DataFrame, list[str]]:
        """Commit the rows that a batch changed; returns them as written, and their dates."""
        (batches, _), folders = self._state()
        if batch >= batches:
            return self._add(rows, (batch + 1, 0), folders)
        prefix = "%012d-0000-" % (batch + 1)
        own = {d: [f for f in fs if f.startswith(prefix)] for d, fs in folders.items()}
        own = {d: fs for d, fs in own.items() if fs}
        return self._rows(own), list(own)

    def change(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Commit changed rows between two batches; returns them as written, and their dates."""
        (batches, step), folders = self._state()
        return self._add(rows, (batches, step + 1), folders)

    def _add(self, rows: DataFrame, version: tuple[int, int], folders: dict[str, list[str]]
             ) -> tuple[DataFrame, list[str]]:
        new = self._write(rows, version)
        self._commit(version, folders | {d: [*folders.get(d, []), f] for d, f in new.items()})
        return self._rows({d: [f] for d, f in new.items()}), list(new)

    def fold(self) -> None:
        """Merge the folders of every date that has several."""
        (batches, step), folders = self._state()
        several = {d: own for d, own in folders.items() if len(own) > 1}
        if several:
            version = batches, step + 1
            new = self._write(self._current(several), version)
            self._commit(version, folders | {d: [f] for d, f in new.items()})
        self._remove_replaced()

    def scattered(self) -> list[str]:
        """The dates that lie in several folders."""
        return [d for d, own in self._state()[1].items() if len(own) > 1]

    def replace(self, rows: DataFrame, dates: Iterable[str]) -> None:
        """Put these rows in the place of all rows of these dates."""
        (batches, step), folders = self._state()
        version = batches, step + 1
        new = self._write(rows, version)
        self._commit(version, {d: own for d, own in folders.items() if d not in set(dates)}
                     | {d: [f] for d, f in new.items()})
        self._remove_replaced()

    def fold_on_schedule(self, batch: int) -> None:
        if (batch + 1) % FOLD_EVERY == 0:
            self.fold()

    def expire(self, before: datetime) -> None:
        """Take out all rows whose time is before ``before`` (UTC). Of what is stored by date, only
        the date that it falls on is written again."""
        (batches, step), folders = self._state()
        day = before.date().isoformat()
        left = {d: own for d, own in folders.items() if d >= day}
        if day in left:
            rows = self._current({day: left[day]})
            old = F.unix_micros(self.time) < round(before.timestamp() * 1_000_000)
            if not rows.where(old).isEmpty():
                left.pop(day)
                new = self._write(rows.where(~old), (batches, step + 1))
                left |= {d: [f] for d, f in new.items()}
        if left != folders:
            self._commit((batches, step + 1), left)

    def outdated(self) -> list[str]:
        """Folders and commit files that the newest commit no longer needs."""
        used = {f for own in self._state()[1].values() for f in own}
        return [f"data/{f}" for f in self._names("data") if f not in used] + [
            f"commits/{n}" for n in self._commits()[:-1]]

    def remove_outdated(self) -> None:
        """Delete what the newest commit no longer needs and this process wrote, at once. Use it when
        nobody still reads an earlier state."""
        self._remove(self.written & set(self.outdated()))

    def _remove_replaced(self) -> None:
        self._remove(self.written & self.replaced)
        self.replaced.clear()
        self.replaced.update(self.written & set(self.outdated()))

    def _remove(self, names: set[str]) -> None:
        for name in names:
            path = self._hadoop_path(name)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.written -= names
