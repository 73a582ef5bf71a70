"""Stored tables whose changes become visible all at once.

A table is a set of parts, each a folder of Parquet files that is never changed. Small
numbered files under ``<root>/_versions`` say which parts make up every table; the
highest number counts. A change writes new parts beside the live ones and then adds one such
file, so a job that dies at any moment leaves either the tables of before or those of after,
and several tables can change together. Until the first change, a table is what lies at
``<root>/<name>.parquet``.

Parts that no version names any more are left where they are, since a running query may
still read them; :meth:`TableStore.unused` lists them for whoever looks after the disk.
"""

from __future__ import annotations

import copy
import json
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOLDER = "_versions"


class Files:
    """The few file operations needed, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._at(path)
        return bool(fs.exists(p))

    def names(self, path: str) -> list[str]:
        p, fs = self._at(path)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def read_text(self, path: str) -> str:
        p, fs = self._at(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file that appears whole or not at all; an existing one is an error."""
        (final, fs), (draft, _) = self._at(path), self._at(f"{path}.{uuid.uuid4().hex[:12]}")
        stream = fs.create(draft, False)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            fs.delete(draft, False)
            raise OSError(f"{path} could not be written: another job may have changed the tables")

    def remove(self, path: str) -> None:
        p, fs = self._at(path)
        fs.delete(p, True)


class TableStore:
    """The tables under one folder. ``schemas`` gives the columns of tables whose layout is fixed."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark, self.root, self.schemas = spark, root, schemas or {}
        self.files = Files(spark)

    def _numbers(self) -> list[int]:
        names = self.files.names(os.path.join(self.root, FOLDER))
        return sorted(int(n[:-5]) for n in names if n.endswith(".json"))

    def version(self, number: int | None = None) -> dict:
        """What a version says, by default the live one: number, step, tables and last keys."""
        numbers = self._numbers()
        if number is None and not numbers:
            return {"number": 0, "step": None, "tables": {}, "keys": {}}
        return json.loads(self.files.read_text(os.path.join(self.root, FOLDER, f"{number or numbers[-1]:012d}.json")))

    def history(self) -> list[tuple[int, str]]:
        """Number and step of every change, oldest first."""
        return [(n, self.version(n)["step"]) for n in self._numbers()]

    def parts(self, name: str, version: dict | None = None) -> dict[str, str]:
        """Folders of a table by part name, none for a table that doesn't exist."""
        tables = (version or self.version())["tables"]
        path = os.path.join(self.root, f"{name}.parquet")
        return tables[name] if name in tables else {"first": path} if self.files.exists(path) else {}

    def exists(self, name: str) -> bool:
        return bool(self.parts(name))

    def read(self, name: str, only: list[str] | None = None) -> DataFrame:
        """A table as it is now, or some of its parts."""
        return self.read_parts(name, [p for k, p in self.parts(name).items() if only is None or k in only])

    def read_parts(self, name: str, folders: list[str]) -> DataFrame:
        """Rows of some folders of a table, in the table's own column types."""
        schema = self.schemas.get(name)
        # Parts written here agree in their types; those that others wrote are read one by one.
        inner = [f for f in folders if f.startswith(os.path.join(self.root, "parts"))]
        typed = self.spark.read.schema(schema) if schema else self.spark.read
        found = [typed.parquet(*inner)] if inner else []
        found += [self.spark.read.parquet(f) for f in folders if f not in inner]
        if not found:
            return self.spark.createDataFrame([], schema or T.StructType())
        if schema:
            found = [df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) for df in found]
        return reduce(DataFrame.unionByName, found)

    def change(self, step: str) -> Change:
        """Begin a change; nothing is visible until its ``commit``."""
        return Change(self, step)

    def unused(self) -> list[str]:
        """Parts under this folder that the live version doesn't name."""
        live = {os.path.relpath(p, self.root).split(os.sep)[1] for parts in self.version()["tables"].values()
                for p in parts.values() if p.startswith(os.path.join(self.root, "parts"))}
        folder = os.path.join(self.root, "parts")
        return sorted(os.path.join(folder, n) for n in self.files.names(folder) if n not in live)


class Change:
    """Parts written for one step. Used as a context, it drops them again if the step fails."""

    def __init__(self, store: TableStore, step: str):
        self.store = store
        self.base = store.version()
        self.next = copy.deepcopy(self.base)
        self.next["number"] += 1
        self.next["step"] = step
        self._written: list[str] = []

    def _write(self, name: str, df: DataFrame, by: str | None = None) -> str:
        folder = os.path.join(self.store.root, "parts", f"{name}-{uuid.uuid4().hex[:12]}")
        self._written.append(folder)
        schema = self.store.schemas.get(name)
        columns = [F.col(f.name).cast(f.dataType) for f in schema.fields] if schema else [F.col(c) for c in df.columns if c != by]
        writer = df.select(*columns, *([by] if by else [])).write
        (writer.partitionBy(by) if by else writer).parquet(folder)
        return folder

    def scratch(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows that several statements of this step need, and read them back; the end removes them."""
        folder = self._write(f"scratch-{name}", df)
        return self.store.spark.read.schema(df.schema).parquet(folder)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """A table's new content; returns the rows as written."""
        folder = self._write(name, df)
        self.next["tables"][name] = {os.path.basename(folder): folder}
        return self.store.read_parts(name, [folder])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Rows to add to a table; returns them as written."""
        folder = self._write(name, df)
        parts = self.store.parts(name, self.next)
        self.next["tables"][name] = {**parts, os.path.basename(folder): folder}
        return self.store.read_parts(name, [folder])

    def replace_parts(self, name: str, df: DataFrame, by: str, whole: bool) -> DataFrame:
        """New content of those parts that ``df`` has rows of, ``by`` being the column with a
        part's name; other parts stay unless the ``whole`` table is given. Returns the rows as written."""
        folder = self._write(name, df.hint("rebalance", by), by)
        fresh = {n.split("=", 1)[1]: os.path.join(folder, n) for n in self.store.files.names(folder) if "=" in n}
        self.next["tables"][name] = fresh if whole else {**self.store.parts(name, self.next), **fresh}
        return self.store.read_parts(name, list(fresh.values()))

    def undo(self, name: str) -> None:
        """Leave a table as it was before this change."""
        self.next["tables"].pop(name, None)
        if name in self.base["tables"]:
            self.next["tables"][name] = self.base["tables"][name]

    def commit(self) -> None:
        """Make everything written by this change live, in one step. Without any, there is no new version."""
        if self.next["tables"] == self.base["tables"]:
            return self._remove(self._written)
        self.store.files.write_text(
            os.path.join(self.store.root, FOLDER, f"{self.next['number']:012d}.json"), json.dumps(self.next))
        live = {p for parts in self.next["tables"].values() for p in parts.values()}
        self._remove(f for f in self._written if not any(p.startswith(f) for p in live))

    def _remove(self, folders) -> None:
        for folder in list(folders):
            self.store.files.remove(folder)
            self._written.remove(folder)

    def __enter__(self) -> Change:
        return self

    def __exit__(self, kind, error, trace) -> None:
        try:
            if error is None:
                self.commit()
        except Exception:
            self._remove(self._written)
            raise
        if isinstance(error, Exception):
            self._remove(self._written)
