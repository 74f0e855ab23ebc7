"""A folder of Parquet tables whose changes commit together.

Parquet has no transactions, so a commit writes every changed table to new, never
reused segment folders and then publishes one small manifest naming the segments of
every table. Readers only follow published manifests, so a failed or half-written run
is invisible and the previous state stays readable. Segments are immutable: appends add
a segment, a rewrite replaces a table's segment list. Paths go through the Hadoop
FileSystem API so the same code works on HDFS, object stores and local disks.

A table with a key can also be updated: a segment then holds the new form of changed rows, and readers see
the newest form of each key. So a commit writes what it changes, however large the table is.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imoflow.session import saved

MANIFEST_DIR = "_manifests"

# The commit that wrote the rows of an updated table. It stands in the names of their files: a number in the rows would give each
# commit a plan of its own to compile. Stores written earlier have it in the rows.
COMMIT = "_commit"
FILE_COMMIT = "cast(substring_index(substring_index(_metadata.file_path, '/seg-', -1), '-', 1) as bigint)"

# Segments of one level that ``tidy`` folds into one of the next, and those of tables that no run reads.
FOLD_AFTER = 16
FOLD_UNREAD_AFTER = 256

# Most keys whose hashes are sent to every task; for more of them, Spark joins as it sees fit.
FEW_KEYS = 4_000_000

# Most rows that are sent whole to every task, which spares a run two of its shuffles.
FEW_ROWS = 10_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file: first under a temporary name, then renamed into place."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise IOError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rows_with_keys(rows: DataFrame, column: str, keys: DataFrame, n_keys: int) -> DataFrame:
    """Rows whose column holds one of the keys, of which there are about ``n_keys``, and perhaps a few others.

    For few keys only their 32-bit hashes travel, so a large table is read where it lies; other rows with such a hash stay in.
    """
    if n_keys > FEW_KEYS:
        return rows.join(keys.select(column).distinct(), column, "left_semi")
    hashes = keys.filter(F.col(column).isNotNull()).select(F.hash(column).alias("_hash"))
    return rows.join(F.broadcast(hashes), F.hash(column) == F.col("_hash"), "left_semi")


def rows_with_any_keys(parts: list[tuple[DataFrame, str, DataFrame]], n_keys: int) -> list[DataFrame]:
    """``rows_with_keys`` for several (rows, column, keys), with about ``n_keys`` keys in all.

    The hashes of all keys are sent to every task together, as each table sent costs the driver a megabyte at least.
    """
    if n_keys > FEW_KEYS:
        return [rows_with_keys(rows, column, keys, n_keys) for rows, column, keys in parts]
    hashes = reduce(DataFrame.unionAll, [keys.filter(F.col(column).isNotNull()).select(F.hash(column).alias("_hash")) for _, column, keys in parts]).distinct()
    found = [
        rows.join(F.broadcast(hashes), F.hash(column) == F.col("_hash"), "left_semi").select(F.lit(i).alias("part"), F.struct(*rows.columns).alias(f"row_{i}"))
        for i, (rows, column, _) in enumerate(parts)
    ]
    found = saved(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found), "found")
    return [found.filter(F.col("part") == i).select(f"row_{i}.*") for i in range(len(parts))]


class Store:
    """Tables under ``root`` that change only through atomic commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cached: dict | None = None

    # -- manifests -------------------------------------------------------------------------
    def versions(self) -> list[int]:
        names = list_names(self.spark, f"{self.root}/{MANIFEST_DIR}")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json") and n.split(".")[0].isdigit())

    def manifest(self, version: int | None = None) -> dict:
        if version is None and self._cached is not None:
            return self._cached
        vs = self.versions()
        if not vs:
            return {"version": 0, "tables": {}, "meta": {}}
        v = vs[-1] if version is None else version
        doc = json.loads(read_text(self.spark, f"{self.root}/{MANIFEST_DIR}/{v:012d}.json"))
        if version is None:
            self._cached = doc
        return doc

    def refresh(self) -> None:
        """Forget the cached manifest (another process may have committed)."""
        self._cached = None

    def segments(self, name: str) -> list[str]:
        entry = self.manifest()["tables"].get(name)
        return list(entry["segments"]) if entry else []

    def read_segments(self, name: str, segments: list[str]) -> DataFrame:
        entry = self.manifest()["tables"][name]
        return self.spark.read.schema(entry["schema"]).parquet(*[f"{self.root}/{s}" for s in segments])

    @property
    def meta(self) -> dict:
        return self.manifest().get("meta", {})

    def has(self, name: str) -> bool:
        return name in self.manifest()["tables"]

    def table(self, name: str, schema=None) -> DataFrame:
        """The committed state of a table: the union of its segments."""
        entry = self.manifest()["tables"].get(name)
        if entry is None:
            if schema is None:
                raise KeyError(f"table {name} is not in the store at {self.root}")
            return self.spark.createDataFrame([], schema)
        if entry.get("key") and len(entry["segments"]) > 1:
            return self.newest(name, self.forms(name))
        paths = [f"{self.root}/{seg}" for seg in entry["segments"]]
        reader = self.spark.read.schema(entry["schema"]) if entry.get("schema") else self.spark.read
        if not paths:
            return self.spark.createDataFrame([], entry["schema"])
        return reader.parquet(*paths)

    def forms(self, name: str, segments: list[str] | None = None) -> DataFrame:
        """Every stored form of a table's rows, with the number of its commit."""
        entry = self.manifest()["tables"][name]
        rows = self.spark.read.schema(f"{entry['schema']}, {COMMIT} bigint").parquet(*[f"{self.root}/{s}" for s in segments or entry["segments"]])
        return rows.withColumn(COMMIT, F.coalesce(COMMIT, F.expr(FILE_COMMIT)))

    def newest(self, name: str, forms: DataFrame, beside: Collection[str] = ()) -> DataFrame:
        """Of some forms of a table's rows the newest of each key, with other columns that stand ``beside`` them."""
        entry = self.manifest()["tables"][name]
        columns = ", ".join(f"`{c}`" for c in [*entry["columns"], *beside])
        return forms.groupBy(entry["key"]).agg(F.expr(f"max_by(struct({columns}), {COMMIT}) as _row")).select("_row.*")

    def find(self, name: str, column: str, keys: DataFrame, n_keys: int) -> DataFrame:
        """The rows of a table whose column holds one of the keys, and perhaps a few others.

        The column must never change in a row. ``n_keys`` is about how many keys there are.
        """
        entry = self.manifest()["tables"][name]
        found = rows_with_keys(self.forms(name), column, keys, n_keys)
        return self.newest(name, found) if entry.get("key") else found.select(*entry["columns"])

    def matched(self, name: str, column: str, few: DataFrame) -> DataFrame:
        """The rows of an updated table joined with a few others, one for each value of the column, which must never change in a row."""
        return self.newest(name, self.forms(name).join(F.broadcast(few), column), [c for c in few.columns if c != column])

    def last_segment(self, name: str) -> DataFrame:
        """The most recently written segment of a table (what the last commit appended)."""
        entry = self.manifest()["tables"][name]
        return self.spark.read.schema(entry["schema"]).parquet(f"{self.root}/{entry['segments'][-1]}")

    # -- commits ---------------------------------------------------------------------------
    def commit(self, appends: dict | None = None, replaces: dict | None = None, meta: dict | None = None, rewrites: dict | None = None, updates: dict | None = None) -> int:
        """Write appended and replaced tables to fresh segments, then publish one manifest.

        Nothing a reader sees changes until the manifest is renamed into place, so either
        all of the commit's tables change or none does. ``rewrites`` maps a table to
        ``(old_segments, frame)``: those segments are swapped for one new segment holding the frame.
        ``updates`` maps a table to ``(key, frame)``: the frame's rows, one a key, are new or take the place of those stored.
        ``meta`` is a dict, or a function of the new table entries returning one.
        The tables are written side by side, as each is a Spark job of its own.
        """
        current = self.manifest()
        version = current["version"] + 1
        tables = {k: dict(v) for k, v in current["tables"].items()}
        token = uuid.uuid4().hex[:12]
        # (table, its segments that stay, name of the new one, frame)
        new = f"seg-{version:012d}-{token}"
        changes = [(name, self.segments(name), new, df) for name, df in (appends or {}).items()]
        changes += [(name, [], new, df) for name, df in (replaces or {}).items()]
        for name, (old, df) in (rewrites or {}).items():
            # The rows stay as old as the newest of them, or they would hide forms written since.
            newest = max((s.split("/")[-1].split("-")[1] for s in old), default=f"{version:012d}")
            changes.append((name, [s for s in self.segments(name) if s not in set(old)], f"seg-{newest}-{token}-rw", df))
        keys = {name: key for name, (key, _) in (updates or {}).items()}
        changes += [(name, self.segments(name), new, df) for name, (_, df) in (updates or {}).items()]

        def write(change: tuple) -> dict:
            name, kept, segment, df = change
            if kept and tables[name].get("columns"):
                df = df.select(*tables[name]["columns"])
            df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{segment}")
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            entry = {"segments": [*kept, f"{name}/{segment}"], "schema": ddl, "columns": df.columns}
            key = keys.get(name) or ((kept or segment.endswith("-rw")) and tables[name].get("key"))
            return entry | ({"key": key} if key else {})

        if changes:
            with ThreadPoolExecutor(min(len(changes), 8)) as pool:
                for (name, *_), entry in zip(changes, pool.map(write, changes)):
                    tables[name] = entry
        new_meta = dict(current.get("meta", {}))
        new_meta.update((meta(tables) if callable(meta) else meta) or {})
        doc = {"version": version, "tables": tables, "meta": new_meta}
        write_text(self.spark, f"{self.root}/{MANIFEST_DIR}/{version:012d}.json", json.dumps(doc))
        self._cached = doc
        return version

    def fold(self) -> list[str]:
        """Fold every table of several segments into one, in one commit; returns the tables folded. No row changes."""
        return self._fold({n: t["segments"] for n, t in self.manifest()["tables"].items() if len(t["segments"]) > 1})

    def tidy(self, unread: Collection[str] = ()) -> list[str]:
        """Fold segments once there are many of a level, in one commit; returns the tables folded. No row changes.

        Only segments that were folded equally often are folded together. So a row is written once a level, not in every fold.
        Tables ``unread`` by the runs that write them gain nothing from few segments, and are folded more rarely.
        """
        many = {}
        for name in self.manifest()["tables"]:
            levels: dict[int, list[str]] = {}
            for s in self.segments(name):
                levels.setdefault(self._levels.get(s, 0), []).append(s)
            many |= {name: same for same in levels.values() if len(same) >= (FOLD_UNREAD_AFTER if name in unread else FOLD_AFTER)}
        return self._fold(many)

    @property
    def _levels(self) -> dict[str, int]:
        """How often each folded segment was folded."""
        return self.meta.get("levels", {})

    def _fold(self, segments: dict[str, list[str]]) -> list[str]:
        """Fold some segments of each table into one."""

        def rows(name: str) -> DataFrame:
            if self.manifest()["tables"][name].get("key"):
                return self.newest(name, self.forms(name, segments[name]))
            return self.read_segments(name, segments[name])

        def levels(tables: dict) -> dict:
            old, stay = self._levels, {s for t in tables.values() for s in t["segments"]}
            new = {tables[n]["segments"][-1]: 1 + max(old.get(s, 0) for s in segments[n]) for n in segments}
            return {"levels": {s: n for s, n in (old | new).items() if s in stay}}

        if segments:
            self.commit(rewrites={n: (segments[n], rows(n)) for n in segments}, meta=levels)
        return list(segments)
