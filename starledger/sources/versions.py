"""Tables that change in one step, several at a time.

A store is a folder with the data of its tables and a list of versions. A version is a small file
that names, for every table, the Parquet folders that hold its rows now, together with notes such as
which loads are part of it. New rows are written into new folders beside the old ones; they count
once the next version's file is complete. So a stop at any point leaves the last version as it was,
a rerun simply writes again, and whoever reads an older version is not disturbed.

Large tables are split into parts, such as order years. A change then names only the parts that it
touches, and all others keep their files. Old folders stay in place until the store's owner removes
them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.sources.storage import _hadoop_path, claim_folder, side_by_side

_PART = "_part"
# A part that consists of more folders than this is written anew when it next grows.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class Table:
    """The columns of a stored table, and the folders of each of its parts."""

    schema: str
    parts: dict[str, list[str]]


@dataclass(frozen=True)
class Version:
    """Everything that a store holds at one point: tables by name, and notes."""

    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Store:
    """The versioned tables below ``root``; one job at a time may change them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def current(self) -> Version:
        """The newest complete version; version 0 is empty."""
        fs, folder = _hadoop_path(self.spark, os.path.join(self.root, "versions"))
        if not fs.exists(folder):
            return Version()
        jvm = self.spark.sparkContext._jvm
        for name in sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True):
            if not name.isdigit():
                continue
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, name))
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if text.endswith("\n"):  # a version without its last line was never finished
                found = json.loads(text)
                return Version(int(name), {n: Table(**t) for n, t in found["tables"].items()}, found["notes"])
        return Version()

    def read(self, table: str, parts: Iterable[str] | None = None, version: Version | None = None) -> DataFrame:
        """A table's rows, or those of some of its parts."""
        found = (version or self.current()).tables[table]
        wanted = found.parts if parts is None else [p for p in parts if p in found.parts]
        folders = [os.path.join(self.root, f) for p in wanted for f in found.parts[p]]
        schema = T.StructType.fromJson(json.loads(found.schema))
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, part: Column | None = None) -> Table:
        """Write rows into new folders, one for each value of ``part``; they belong to no version yet."""
        claim_folder(self.spark, self.root)
        folder = os.path.join(table, uuid.uuid4().hex)
        path = os.path.join(self.root, folder)
        schema = rows.schema.json()
        if part is None:
            rows.write.parquet(path)
            return Table(schema, {"": [folder]})
        with side_by_side(self.spark):
            rows.withColumn(_PART, part).write.partitionBy(_PART).parquet(path)
        fs, p = _hadoop_path(self.spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return Table(schema, {n.removeprefix(f"{_PART}="): [os.path.join(folder, n)] for n in names if n.startswith(_PART)})

    def grown(self, table: str, rows: DataFrame, part: Column, version: Version) -> Table:
        """``table`` with more rows. Parts without new rows keep their files, the others gain a folder each.

        Parts that have gathered many folders are written anew as one.
        """
        new, old = self.write(table, rows, part), version.tables[table]
        parts = old.parts | {p: old.parts.get(p, []) + folders for p, folders in new.parts.items()}
        crowded = [p for p in new.parts if len(parts[p]) > MAX_FOLDERS]
        if crowded:
            together = self.read(table, crowded, Version(0, {table: Table(old.schema, parts)}))
            parts |= self.write(table, together, part).parts
        return Table(old.schema, parts)

    def rewritten(self, table: str, rows: DataFrame, part: Column, touched: Iterable[str], version: Version) -> Table:
        """``table`` with the ``touched`` parts replaced by ``rows``; a part without rows goes, all others keep their files."""
        new, gone = self.write(table, rows, part), set(touched)
        return Table(new.schema, {p: f for p, f in version.tables[table].parts.items() if p not in gone} | new.parts)

    def commit(self, base: Version, tables: dict[str, Table], notes: dict | None = None) -> Version:
        """Make a new version of ``base`` with some tables and notes replaced. Fails if another job was faster."""
        newest = self.current()
        if newest.number != base.number:
            raise RuntimeError(f"{self.root} changed from version {base.number} to {newest.number} meanwhile")
        fs, folder = _hadoop_path(self.spark, os.path.join(self.root, "versions"))
        taken = [int(s.getPath().getName()) for s in fs.listStatus(folder) if s.getPath().getName().isdigit()] if fs.exists(folder) else []
        made = Version(max(taken, default=0) + 1, base.tables | tables, base.notes | (notes or {}))
        text = json.dumps({"tables": {n: vars(t) for n, t in made.tables.items()}, "notes": made.notes}) + "\n"
        # Names have equal lengths, so that they sort by number.
        out = fs.create(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{made.number:012d}"), False)
        out.write(bytearray(text.encode()))
        out.close()
        return made

    def replace(self, table: str, rows: DataFrame, part: Column | None = None) -> DataFrame:
        """Replace a whole table by ``rows`` and return it as stored."""
        base = self.current()
        return self.read(table, version=self.commit(base, {table: self.write(table, rows, part)}))


def results_path(spark: SparkSession, job: str) -> str:
    """Where the results of a ready-to-run job always go: a folder in the session's shared warehouse."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "starledger_results", job)


def part_of(column: str, parts: int) -> Column:
    """Deal rows over numbered parts by the hash of a column."""
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("string")
