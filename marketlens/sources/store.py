"""A folder of named tables whose replacement is atomic and restart-safe.

Each write of a table goes to a new version folder; the version becomes
visible only after Spark's write has committed, by adding a small commit
marker.  Readers always read the newest committed version, so

* a job stopped part-way leaves no partial table visible,
* rerunning a job replaces tables instead of appending to them, and
* two reruns with the same input give the same visible tables.

A version lists the folders that hold its rows, so ``append`` adds a folder and
``replace`` exchanges some, and both leave all other stored files alone.

Markers are created under a temporary name and renamed into place through
the Hadoop file system of the path, which is atomic on HDFS and local
disks.  ``drop_superseded`` removes old rows that the same store object wrote;
those of earlier runs are left for the operator to prune.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Ids are hex text, which zstd stores in about half the room that Spark's default takes.
COMPRESSION = "zstd"
_COMMITS = "_commits"
FOLDER = "_folder"


def new_run_id() -> str:
    """A sortable, unique identifier for one run of a job."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:10]}"


def _new_files(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("errorifexists").option("compression", COMPRESSION)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._written: dict[str, set[str]] = {}

    # -- paths -----------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit_dir(self, name: str) -> str:
        return f"{self._table_dir(name)}/{_COMMITS}"

    # -- committed versions ----------------------------------------------
    def _commits(self, name: str) -> list[str]:
        path = self._Path(self._commit_dir(name))
        if not self._fs.exists(path):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(path)]
        return sorted(n for n in names if not n.startswith("."))

    def current_version(self, name: str) -> str | None:
        commits = self._commits(name)
        return commits[-1] if commits else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def _manifest(self, name: str) -> dict:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        stream = self._fs.open(self._Path(f"{self._commit_dir(name)}/{version}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        return json.loads(text)

    def path_of(self, name: str) -> str:
        """The folder of a table that was written in one go."""
        return f"{self.root}/{self._manifest(name)['locations'][0]}"

    def folders(self, name: str) -> list[str]:
        """The folders that hold the rows of the current version."""
        return [f"{self.root}/{at}" for at in self._manifest(name)["locations"]]

    def _commit(self, name: str, version: str, locations: list[str],
                columns: list[str] | None = None) -> None:
        manifest = {"locations": locations, "columns": columns}
        self._written.setdefault(name, set()).add(locations[-1])
        commit_dir = self._Path(self._commit_dir(name))
        self._fs.mkdirs(commit_dir)
        tmp = self._Path(f"{self._commit_dir(name)}/.pending-{version}")
        out = self._fs.create(tmp, True)
        out.write(bytearray(json.dumps(manifest).encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, self._Path(f"{self._commit_dir(name)}/{version}")):
            raise OSError(f"could not commit version {version} of {name}")

    # -- public API ------------------------------------------------------
    def write(self, name: str, df: DataFrame, run_id: str | None = None,
              partition_by: list[str] | None = None, columns: list[str] | None = None) -> str:
        """Write ``df`` as the new version of ``name``; return its folder.

        ``columns`` are those that readers see, all if not given.
        """
        version = run_id or new_run_id()
        target = f"{self._table_dir(name)}/v-{version}"
        writer = _new_files(df)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._commit(name, version, [f"{name}/v-{version}"], columns)
        return target

    def append(self, name: str, df: DataFrame, run_id: str | None = None) -> None:
        """Add the rows of ``df`` to the stored table; its files stay as they are."""
        version = run_id or new_run_id()
        stored = self._manifest(name)
        _new_files(df).parquet(f"{self._table_dir(name)}/v-{version}")
        self._commit(name, version, [*stored["locations"], f"{name}/v-{version}"], stored["columns"])

    def read_folders(self, name: str, schema: StructType, folders: list[str] | None = None) -> DataFrame:
        """A table's rows with ``schema`` and ``_folder``, the one of its folders that holds the row.

        The schema may have columns that readers of the table don't see; those that
        a folder lacks are NULL.  ``folders`` limits the rows to some of them.
        """
        at = self._manifest(name)["locations"] if folders is None else self._named(name, folders)
        inside = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)/[^/]+$", 1)
        rows = self.spark.read.schema(schema).parquet(*[f"{self.root}/{a}" for a in at])
        return rows.select(*schema.fieldNames(), F.url_decode(inside).alias(FOLDER))

    def _named(self, name: str, folders: list[str]) -> list[str]:
        return [at for at in self._manifest(name)["locations"] if "/".join(at.split("/")[-2:]) in folders]

    def replace(self, name: str, df: DataFrame, folders: list[str], run_id: str | None = None,
                columns: list[str] | None = None) -> None:
        """Publish the table with the rows of ``df`` instead of those in ``folders``; the others stay as they are.

        ``columns`` are those that readers see, as before if not given.
        """
        version = run_id or new_run_id()
        stored, gone = self._manifest(name), self._named(name, folders)
        _new_files(df).parquet(f"{self._table_dir(name)}/v-{version}")
        kept = [at for at in stored["locations"] if at not in gone]
        self._commit(name, version, [*kept, f"{name}/v-{version}"], columns or stored["columns"])

    def _rows(self, locations: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{at}" for at in locations])

    def drop_superseded(self, name: str) -> None:
        """Delete rows that this object wrote and the table's current version no longer holds."""
        current = set(self._manifest(name)["locations"])
        for location in self._written.get(name, set()) - current:
            self._fs.delete(self._Path(f"{self.root}/{location}"), True)
        self._written[name] = self._written.get(name, set()) & current

    def write_split(self, df: DataFrame, column: str,
                    tables: dict[str, tuple[str, list[str]]], run_id: str | None = None) -> None:
        """Write ``df`` once, partitioned by ``column``, and publish each value as a table.

        ``tables`` maps a value of ``column`` to ``(table name, columns)``.
        One pass over the data produces every table; each is committed only
        after the whole write has succeeded.  A value with no rows becomes an
        empty table.
        """
        version = run_id or new_run_id()
        location = f"_split/{version}-{uuid.uuid4().hex[:8]}"
        _new_files(df).partitionBy(column).parquet(f"{self.root}/{location}")
        for value, (name, columns) in tables.items():
            part = f"{location}/{column}={value}"
            if self._fs.exists(self._Path(f"{self.root}/{part}")):
                self._commit(name, version, [part], columns)
            else:
                empty = self.spark.createDataFrame([], df.select(*columns).schema)
                self.write(name, empty, version)

    def read(self, name: str) -> DataFrame:
        """The newest committed version of ``name``."""
        manifest = self._manifest(name)
        df = self._rows(manifest["locations"])
        return df.select(*manifest["columns"]) if manifest.get("columns") else df

    def tables_under(self, prefix: str) -> list[str]:
        """Names of committed tables in the sub-folder ``prefix``."""
        folder = self._Path(f"{self.root}/{prefix}")
        if not self._fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(folder) if s.isDirectory()]
        return sorted(n for n in names if self.exists(f"{prefix}/{n}"))

    def tables(self) -> list[str]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(root) if s.isDirectory()]
        return sorted(n for n in names if self.exists(n))
