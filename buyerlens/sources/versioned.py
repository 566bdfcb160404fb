"""Tables that change in one step.

A table is a folder of parts and a pointer file. Every write goes to a new part under a
fresh name, which nobody reads yet; then the pointer, which names the parts that make up
the table, is replaced in one atomic rename. A job that stops anywhere before that leaves
the table as it was, and readers that began before go on with the old parts. Parts that
are no longer named stay on disk, so that such readers can finish; ``unused_folders``
lists them for clean-up. One job at a time may write to a table.

Parts may hold rows of several landing days. Writing a day again names its new part for it
and masks the day in the old one. Small parts are put together once there are many.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_current.json"
#: Parts under this size are small. Once a table has this many of them, they become one.
SMALL_BYTES, MANY_SMALL = 128 << 20, 16


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files with rows of one kind. ``days`` are the landing days (ISO text) that count."""

    folder: str
    kind: str = "rows"
    days: tuple[str, ...] = ()
    #: Whether the files also hold days that other parts have replaced.
    masked: bool = False
    size: int = 0


@dataclass
class VersionedTable:
    """The table at ``path`` as its pointer names it when this object is made or switched."""

    spark: SparkSession
    path: str
    parts: list[Part] = field(init=False)
    #: What jobs note beside the parts, such as the days they have done; changes together with them.
    notes: dict = field(init=False)

    def __post_init__(self) -> None:
        self.path = self.path.rstrip("/")
        jvm = self.spark.sparkContext._jvm
        self._conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.path).getFileSystem(self._conf)
        self.parts, self.notes = [], {}
        if self.exists():
            stream = self._files.open(self._path(f"{self.path}/{POINTER}"))
            try:
                found = json.loads(bytes(stream.readAllBytes()))
            finally:
                stream.close()
            self.parts = [Part(**p | {"days": tuple(p["days"])}) for p in found["parts"]]
            self.notes = found["notes"]

    def exists(self) -> bool:
        return bool(self._files.exists(self._path(f"{self.path}/{POINTER}")))

    def write(self, df: DataFrame, kind: str = "rows", days: Iterable[str] = (), partition_by: Iterable[str] = ()) -> Part:
        """Write a new part, which stays unread until ``switch`` names it."""
        folder = f"{kind}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        size = self._files.getContentSummary(self._path(f"{self.path}/{folder}")).getLength()
        return Part(folder, kind, tuple(sorted(days)), size=size)

    def switch(self, parts: list[Part], notes: dict | None = None) -> None:
        """Make these parts and notes the table, in one step."""
        notes = self.notes if notes is None else notes
        draft = f"{self.path}/_{uuid.uuid4().hex}.json"
        stream = self._files.create(self._path(draft))
        stream.write(json.dumps({"parts": [asdict(p) for p in parts], "notes": notes}).encode())
        stream.close()
        fs = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 1)
        options[0] = getattr(fs, "Options$Rename").OVERWRITE
        where = self._path(self.path).toUri()
        fs.FileContext.getFileContext(where, self._conf).rename(self._path(draft), self._path(f"{self.path}/{POINTER}"), options)
        self.parts, self.notes = list(parts), notes

    def of_kind(self, kind: str) -> list[Part]:
        return [p for p in self.parts if p.kind == kind]

    def with_days(self, *new: Part) -> list[Part]:
        """All parts and the new ones, whose days are masked in the older parts of the same kind."""
        loaded = {(p.kind, d) for p in new for d in p.days}
        parts = []
        for old in self.parts:
            days = tuple(d for d in old.days if (old.kind, d) not in loaded)
            if days == old.days:
                parts.append(old)
            elif days:
                parts.append(replace(old, days=days, masked=True))
        return [*parts, *new]

    def read(self, kind: str = "rows", days: Iterable[str] | None = None, parts: list[Part] | None = None) -> DataFrame | None:
        """Rows of a kind, of all days or only those given; None if no part can have any.

        Only parts with one of the days are opened. Those kept by day have a ``batch_date`` column.
        """
        parts = self.of_kind(kind) if parts is None else parts
        wanted = None if days is None else set(days)
        whole, some = [], []
        for part in parts:
            here = part.days if wanted is None else tuple(d for d in part.days if d in wanted)
            if not part.masked and len(here) == len(part.days):
                whole.append(f"{self.path}/{part.folder}")
            elif here:
                some.append(self._read(f"{self.path}/{part.folder}").where(F.col("batch_date").isin([F.lit(d).cast("date") for d in here])))
        found = ([self._read(*whole)] if whole and (wanted is None or wanted) else []) + some
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found) if found else None

    def _read(self, *folders: str) -> DataFrame:
        return self.spark.read.parquet(*folders)

    def compact(self, kind: str = "rows") -> bool:
        """Put the small parts of a kind together if there are many; whether there were. The rows stay the same."""
        small = [p for p in self.of_kind(kind) if p.size < SMALL_BYTES]
        if len(small) < MANY_SMALL:
            return False
        files = -(-sum(p.size for p in small) // SMALL_BYTES)
        rows = self.read(kind, parts=small).repartitionByRange(files, "batch_date")
        merged = self.write(rows, kind, {d for p in small for d in p.days})
        self.switch([p for p in self.parts if p not in small] + [merged])
        return True

    def unused_folders(self) -> list[str]:
        """Folders of parts that the table no longer names: left by earlier versions or stopped jobs."""
        named = {p.folder for p in self.parts}
        found = [s.getPath() for s in self._files.listStatus(self._path(self.path)) if s.isDirectory()]
        return sorted(p.toString() for p in found if p.getName() not in named)


def replace_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Make ``df`` the whole contents of the table at ``path`` and return it read back."""
    table = VersionedTable(df.sparkSession, path)
    table.switch([table.write(df, partition_by=partition_by)])
    return table.read()
