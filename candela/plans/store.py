"""A folder of versioned, date-partitioned Parquet tables: the prices, indicators and derived tables.

A table is a folder of data files and one of versions. Every write puts its rows, one folder for each
UTC date, where no reader looks yet; then it publishes a version, a small file that names the folders
of every date, in one step. So a run that is killed leaves the version before it in place, rows can be
written to a table that the same plan reads, dates that a write doesn't touch keep their files, and
dropping whole dates rewrites nothing. The size of a version follows the number of dates.

There is one writer for a table at a time. Old versions stay readable; how long is up to whoever
cleans the store, except where ``keep_versions`` lets a long-running writer delete its own.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candela.functions import utc_date
from candela.schemas import STORED_SCHEMAS
from candela.session import new_scratch_dir

PARTITION_COL = "ts_date"

def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage (a lost executor recomputes from these files, and a
    later overwrite of the tables ``df`` was read from is safe). Unlike
    ``Dataset.checkpoint``, which computes the plan a second time to write
    its files unless it is persisted, the plan runs exactly once.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def release(*staged: DataFrame) -> None:
    """Delete the folders behind DataFrames returned by :func:`stage` once nothing reads them."""
    for df in staged:
        if df is not None:
            _remove_own(df.sparkSession, df)


def _remove_own(spark: SparkSession, df: DataFrame) -> None:
    """Delete the staged files behind ``df`` (only ever a folder this module just made)."""
    files = df.inputFiles()
    if files:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def gather(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Bring the rows of a UTC date and ticker (or rule) together in one task."""
    return df.repartition(utc_date(time_col), *_series(df))


def _series(df: DataFrame) -> list[str]:
    return [c for c in ("symbol", "rule_id") if c in df.columns][:1]


@dataclass(frozen=True)
class Version:
    """The folders that hold each date of a table, as published by one write."""

    number: int
    dates: dict[str, list[str]]
    schema: dict
    run: str | None = None
    notes: dict = field(default_factory=dict)


class TableStore:
    """Versioned tables under one root folder.

    ``run`` names the unit of work that writes belong to, for :meth:`begin`. With ``keep_versions``,
    folders that this object wrote are deleted once no version of the newest so many names them.
    """

    def __init__(self, spark: SparkSession, root: str, keep_versions: int | None = None):
        self.spark = spark
        self.root = root
        self.run: str | None = None
        self._keep = keep_versions
        self._made: dict[str, set[str]] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _files(self, path: str):
        """The file system and path object behind ``path``."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _names(self, path: str) -> list[str]:
        files, p = self._files(path)
        return [s.getPath().getName() for s in files.listStatus(p)] if files.exists(p) else []

    # ------------------------------------------------------------ versions

    def versions(self, name: str) -> list[int]:
        """The numbers of all published versions, oldest first."""
        return sorted(int(n[1:-5]) for n in self._names(self.path(f"{name}/_versions")) if n[0] == "v" and n.endswith(".json"))

    def version(self, name: str, number: int | None = None) -> Version | None:
        """A published version, by default the newest; None if the table doesn't exist."""
        if number is None:
            number = max(self.versions(name), default=None)
            if number is None:
                return None
        files, p = self._files(self.path(f"{name}/_versions/v{number}.json"))
        stream = files.open(p)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return Version(**json.loads(text))

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def _publish(self, name: str, dates: dict[str, list[str]], schema: dict, notes: dict | None = None) -> Version:
        """Make ``dates`` the table's newest version in one step."""
        before = max(self.versions(name), default=0)
        version = Version(before + 1, dates, schema, self.run, notes or {})
        files, draft = self._files(self.path(f"{name}/_versions/draft-{uuid.uuid4().hex}"))
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(asdict(version), default=str).encode()))
        out.close()
        _, final = self._files(self.path(f"{name}/_versions/v{version.number}.json"))
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another writer has published version {version.number} of {name}")
        self._forget(name, version.number)
        return version

    def create(self, *names: str) -> None:
        """Publish declared tables that don't exist yet, without rows."""
        for name in names:
            if not self.exists(name):
                self._publish(name, {}, STORED_SCHEMAS[name].jsonValue())

    def _forget(self, name: str, newest: int) -> None:
        made = self._made.get(name)
        if self._keep is None or not made:
            return
        used = {f for n in self.versions(name) if n > newest - self._keep for fs in self.version(name, n).dates.values() for f in fs}
        for folder in [m for m in made if m not in {f.split("/")[0] for f in used}]:
            files, p = self._files(self.path(f"{name}/{folder}"))
            files.delete(p, True)
            made.discard(folder)

    def begin(self, run: str, tables: list[str]) -> None:
        """Start a unit of work that may have been interrupted: undo what it wrote to ``tables`` before.

        Later writes are marked with ``run``, so that a repeat finds them.
        """
        self.run = None
        for name in tables:
            number = undo = max(self.versions(name), default=0)
            while undo and self.version(name, undo).run == run:
                undo -= 1
            if undo < number:
                old = self.version(name, undo) if undo else None
                self._publish(name, old.dates if old else {}, old.schema if old else self.version(name).schema, old.notes if old else None)
        self.run = run

    def changed_dates(self, name: str, since: int | None) -> list[str]:
        """Dates that the newest version holds in other folders than version ``since``, lost dates included; all if None."""
        new = self.version(name)
        new_dates = new.dates if new else {}
        old = self.version(name, since).dates if since is not None else {}
        return sorted(d for d in {*new_dates, *old} if new_dates.get(d) != old.get(d))

    # --------------------------------------------------------------- rows

    def read(self, name: str, dates: list | None = None, schema: StructType | None = None, version: int | None = None) -> DataFrame:
        """The table's rows, optionally only those of ``dates`` or of an older version.

        Only the folders of the wanted dates are read. A table that doesn't exist yet is empty, with
        ``schema`` or the declared one of ``STORED_SCHEMAS``.
        """
        found = self.version(name, version)
        if found is None:
            schema = schema or STORED_SCHEMAS.get(name)
            if schema is None:
                raise ValueError(f"there is no table {name} in {self.root}")
            return self._nothing(schema)
        schema = StructType.fromJson(found.schema)
        wanted = found.dates if dates is None else {str(d) for d in dates} & found.dates.keys()
        folders = [self.path(f"{name}/{f}") for d in sorted(wanted) for f in found.dates[d]]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self._nothing(schema)

    def _nothing(self, schema: StructType) -> DataFrame:
        """No rows; the limit lets Spark leave out joins with them."""
        return self.spark.createDataFrame([], schema).limit(0)

    def _write(self, name: str, df: DataFrame, time_col: str, gathered: bool = False) -> dict[str, list[str]]:
        """Write ``df`` to new folders that no version names yet; returns them by date.

        Rows that are ``gathered`` already, like those of :func:`gather`, aren't shuffled again.
        """
        folder = uuid.uuid4().hex[:16]
        self._made.setdefault(name, set()).add(folder)
        ((df if gathered else gather(df, time_col)).withColumn(PARTITION_COL, utc_date(time_col))
         .sortWithinPartitions(PARTITION_COL, *_series(df), time_col)
         .write.option("compression", "zstd").partitionBy(PARTITION_COL).parquet(self.path(f"{name}/{folder}")))
        parts = [n for n in self._names(self.path(f"{name}/{folder}")) if n.startswith(f"{PARTITION_COL}=")]
        return {n.split("=", 1)[1]: [f"{folder}/{n}"] for n in parts}

    def write_all(self, name: str, df: DataFrame, time_col: str = "ts", notes: dict | None = None, gathered: bool = False) -> Version:
        """Replace the whole table with ``df``.

        Rows are clustered by (date, symbol) and sorted by time within each
        file, so Parquet row-group statistics prune ticker and time filters.
        """
        return self._publish(name, self._write(name, df, time_col, gathered), df.schema.jsonValue(), notes)

    def replace_dates(self, name: str, df: DataFrame, time_col: str = "ts", dates: list | None = None, notes: dict | None = None,
                      gathered: bool = False, added: list | None = None) -> Version:
        """Replace the dates present in ``df``, and those of ``dates`` even if ``df`` has no row of them.

        On dates of ``added``, the rows of ``df`` are added to the stored ones.
        """
        old = self.version(name)
        kept = {d: f for d, f in (old.dates if old else {}).items() if d not in {str(x) for x in dates or ()}}
        notes = notes if notes is not None or old is None else old.notes
        beside = {str(x) for x in added or ()}
        new = {d: (kept.get(d, []) if d in beside else []) + f for d, f in self._write(name, df, time_col, gathered).items()}
        return self._publish(name, kept | new, old.schema if old else df.schema.jsonValue(), notes)

    def drop_dates(self, name: str, dates: list, notes: dict | None = None) -> Version:
        """Remove all rows of ``dates``; no file is read or written but the new version."""
        old = self.version(name)
        return self._publish(name, {d: f for d, f in old.dates.items() if d not in {str(x) for x in dates}}, old.schema, old.notes if notes is None else notes)

    def append(self, name: str, df: DataFrame, time_col: str = "ts", gathered: bool = False) -> Version:
        """Add rows; the files there are stay."""
        old = self.version(name)
        dates = dict(old.dates) if old else {}
        for date, folders in self._write(name, df, time_col, gathered).items():
            dates[date] = dates.get(date, []) + folders
        return self._publish(name, dates, old.schema if old else df.schema.jsonValue(), old.notes if old else None)

    def write_plain(self, name: str, df: DataFrame, mode: str = "overwrite") -> None:
        """A single folder of rows without versions (reports, catalogues)."""
        df.write.mode(mode).parquet(self.path(name))

    def read_plain(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def dates_of(df: DataFrame, time_col: str = "ts") -> list:
    """Distinct UTC dates of a batch (bounded by the calendar, so safe to bring to the driver)."""
    return sorted(r[0] for r in df.select(utc_date(time_col).alias("d")).distinct().collect()
                  if r[0] is not None)


def on_dates(df: DataFrame, dates: list, time_col: str = "ts") -> DataFrame:
    """Rows whose UTC date is in ``dates``."""
    return df.filter(utc_date(time_col).isin(list(dates)))
