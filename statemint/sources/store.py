"""The folder the write jobs maintain.

Parquet tables cannot be updated in place, so every run writes new folders below
one root, and one small file in ``log`` makes them count, all at once:

* ``log/<n>.json``        what the n-th run added or replaced
* ``ledger/...``          whole ledger snapshots, and rows appended to them
* ``manifest/...``        conversion manifest rows; the latest of an output name counts
* ``converted/...``       the text rows of the CSV files a run wrote
* ``csv/.../<name>``      converted CSV files under their own names
* ``import_rows/...``     import batches
* ``batch_status/...``    which batches were published, or taken back; the latest counts
* ``tables/<name>/...``   quarantine and error tables
* ``staging/<run>/...``   materialized intermediate results of a run

A run that stops before its log entry leaves nothing that a reader or a later run
would see.  Nothing a job is reading is ever overwritten.  One job at a time writes
to a store; a second one fails when it finds its log number taken.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.session import work_dir


IMPORT_ROWS = ("import_id string, account_id string, path string, row_no int, date string, amount string, "
               "name string, published boolean, staged_at timestamp_ntz")
MANIFEST = ["output_name", "path", "n_rows", "converted_at"]


def run_stamp() -> str:
    """Sortable run id: UTC time plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class Commit:
    """The tables one run adds to a store.

    Used as a context: readers see all of them once it ends without an error.
    """

    def __init__(self, store: "Store", run_id: str):
        self.store = store
        self.run_id = run_id
        self.parts: dict[str, list] = {}

    def __enter__(self) -> "Commit":
        return self

    def __exit__(self, error, *_) -> None:
        if error is None and self.parts:
            self.store.write_log({"run": self.run_id, "parts": self.parts})

    def folder(self, table: str, kind: str = "append") -> str:
        """A new folder that becomes part of ``table``."""
        part = f"{table}/{self.run_id}-{uuid.uuid4().hex[:8]}"
        self.parts.setdefault(table, []).append([part, kind])
        return self.store.path(part)

    def add(self, table: str, rows: DataFrame, kind: str = "append") -> DataFrame:
        """Write rows that become part of ``table``, and return them as written."""
        path = self.folder(table, kind)
        rows.write.parquet(path)
        return self.store.spark.read.parquet(path)

    def append_ledger(self, rows: DataFrame) -> DataFrame:
        return self.add("ledger", rows)

    def replace_ledger(self, ledger: DataFrame) -> DataFrame:
        """A whole new ledger snapshot; the one being read stays."""
        return self.add("ledger", ledger, "full")

    def add_import_rows(self, rows: DataFrame) -> DataFrame:
        """New batches, all in the one schema that later jobs read."""
        if "staged_at" not in rows.columns:
            rows = rows.withColumn("staged_at", now_literal())
        schema = self.store.spark.createDataFrame([], IMPORT_ROWS).schema
        return self.add("import_rows", rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]))

    def mark_batches(self, batches: DataFrame, published: bool = True) -> None:
        """Set ``published`` for all rows of these batches."""
        self.add("batch_status", batches.select("import_id").distinct().withColumn("published", F.lit(published)))


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: dict[str, dict] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "store") -> "Store":
        """A new, empty store below the session's shared work folder."""
        return cls(spark, f"{work_dir(spark)}/statemint/{name}-{run_stamp()}")

    # -- file system and log -----------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _fs_path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        hp = jvm.org.apache.hadoop.fs.Path(p)
        return hp.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hp

    def children(self, p: str) -> list[str]:
        fs, hp = self._fs_path(p)
        return sorted(s.getPath().getName() for s in fs.listStatus(hp)) if fs.exists(hp) else []

    def commit(self, run_id: str | None = None) -> Commit:
        return Commit(self, run_id or run_stamp())

    def log(self) -> list[dict]:
        """All log entries in order; each is read once."""
        names = [n for n in self.children(self.path("log")) if n.endswith(".json") and n[0].isdigit()]
        for name in names:
            if name not in self._log:
                fs, hp = self._fs_path(self.path("log", name))
                stream = fs.open(hp)
                try:
                    self._log[name] = json.loads(bytes(stream.readAllBytes()).decode())
                finally:
                    stream.close()
        return [self._log[n] for n in names]

    def write_log(self, entry: dict) -> None:
        """Make a run's parts count: its entry appears under the next number, whole, by a rename."""
        fs, final = self._fs_path(self.path("log", f"{len(self.log()) + 1:09d}.json"))
        _, draft = self._fs_path(self.path("log", f"_{uuid.uuid4().hex}"))
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(entry).encode()))
        finally:
            stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another job wrote to {self.root} during this run; run it again")

    def has_run(self, run_id: str) -> bool:
        return any(entry["run"] == run_id for entry in self.log())

    def parts(self, table: str) -> list[tuple[int, str, str]]:
        """``(number, path, kind)`` of every part of a table, oldest first."""
        return [(n, self.path(part), kind) for n, entry in enumerate(self.log(), 1)
                for part, kind in entry["parts"].get(table, [])]

    def read(self, table: str) -> DataFrame | None:
        """All rows ever added to a table, with the ``version`` that added them; None if there are none."""
        found = None
        for n, path, _ in self.parts(table):
            rows = self.spark.read.parquet(path).withColumn("version", F.lit(n))
            found = rows if found is None else found.unionByName(rows)
        return found

    # -- ledger ------------------------------------------------------------
    def ledger(self, base: DataFrame) -> DataFrame:
        """Current ledger: latest snapshot (or ``base``) plus later appends."""
        cols, appended = base.columns, []
        for _, path, kind in self.parts("ledger"):
            if kind == "full":
                base, appended = self.spark.read.parquet(path), []
            else:
                appended.append(path)
        if appended:
            base = base.select(*cols).unionByName(self.spark.read.parquet(*appended).select(*cols))
        return base.select(*cols)

    # -- conversion state --------------------------------------------------
    def own_manifest(self) -> DataFrame:
        """Manifest rows written here, the latest of each output name, with their ``version``."""
        rows = self.read("manifest")
        if rows is None:
            return self.spark.createDataFrame([], "output_name string, path string, n_rows bigint, "
                                                  "converted_at timestamp_ntz, version int")
        if len(self.parts("manifest")) == 1:
            return rows.select(*MANIFEST, "version")
        latest = rows.groupBy("output_name").agg(F.max_by(F.struct("path", "n_rows", "converted_at", "version"), "version")
                                                 .alias("latest"))
        return latest.select("output_name", "latest.*")

    def manifest(self, base: DataFrame) -> DataFrame:
        """All conversions; one written here replaces that of the same name in ``base``."""
        if not self.parts("manifest"):
            return base.select(*MANIFEST)
        own = self.own_manifest().select(*MANIFEST)
        return base.select(*MANIFEST).join(own, "output_name", "left_anti").select(*MANIFEST).unionByName(own)

    def converted_rows(self, base: DataFrame) -> DataFrame:
        """Rows of all converted CSVs, each as its latest conversion wrote it."""
        rows = self.read("converted")
        if rows is None:
            return base
        names = self.own_manifest().select("output_name", "version")
        own = rows.join(names, ["output_name", "version"], "left_semi")
        return base.join(names, "output_name", "left_anti").select(*base.columns).unionByName(own.select(*base.columns))

    def csv_folders(self) -> list[str]:
        """Folders of converted CSV files, oldest first."""
        return [path for _, path, _ in self.parts("csv")]

    # -- import batches ----------------------------------------------------
    def import_rows(self, base: DataFrame | None = None) -> DataFrame:
        """Rows of all batches, those of ``base`` included, with what became of them.

        A batch that was staged again counts as last written.
        """
        empty = self.spark.createDataFrame([], IMPORT_ROWS)
        rows = self.read("import_rows")
        if rows is None:
            rows = empty.withColumn("version", F.lit(0))
        elif len(self.parts("import_rows")) > 1:
            latest = rows.groupBy("import_id").agg(F.max("version").alias("version"))
            rows = rows.join(latest, ["import_id", "version"], "left_semi")
        if base is not None:
            rows = base.select(*empty.columns).withColumn("version", F.lit(0)).unionByName(rows)
        status = self.read("batch_status")
        if status is not None:
            latest = status.groupBy("import_id").agg(F.max(F.struct("version", "published")).alias("now"))
            newer = F.col("now.version") > F.col("version")
            rows = rows.join(latest, "import_id", "left").withColumn(
                "published", F.when(newer, F.col("now.published")).otherwise(F.col("published")))
        return rows.select(*empty.columns)

    # -- other tables ------------------------------------------------------
    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report; each run's is kept in a folder of its own."""
        return self._write(self.path("tables", name, run_stamp()), df)

    def stage(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result and read it back, cutting the
        lineage (and freezing it before later writes change its inputs)."""
        return self._write(self.path("staging", run_id, f"{name}-{uuid.uuid4().hex[:8]}"), df)

    def _write(self, path: str, df: DataFrame) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def now_literal(ts: datetime | None = None):
    """A job-wide timestamp literal, fixed for the whole run."""
    ts = ts or datetime.now(timezone.utc).replace(tzinfo=None)
    return F.lit(ts).cast("timestamp_ntz")
