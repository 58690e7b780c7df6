"""Sinks: published mart tables, JSON snapshots, flat exports and JSON rows.

A published mart is a folder of immutable Parquet versions plus a commit
log.  Each publish writes a new version (never overwriting or appending to
files a reader may be using), writes its JSON snapshot, and only then adds
a commit record naming the live folder of every month.  Readers follow the
latest commit, so a refresh that dies half-way leaves the previous version
in place and a reader never sees a partial or mixed mart.  Commits record
the run's ``as_of`` so a restarted refresh can tell which marts are done.

Month folders let a later run replace only recent months: the new commit
points the replaced months at the new version and keeps the others.  Old
versions are left in place for time travel; retention is the storage
lifecycle's job, since a run deletes nothing it did not write itself.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("as_of", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
        T.StructField("part_rows", T.ArrayType(T.LongType())),
    ]
)


def new_run_id(as_of: dt.date | None = None) -> str:
    stamp = as_of.strftime("%Y%m%d") if as_of else "run"
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Shared folder for published marts: ``lendscope.output.dir`` or a folder in the warehouse."""
    configured = spark.conf.get("lendscope.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/lendscope"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only when the session names none is one set, inside the warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


# --- JSON snapshots, exports and rows -----------------------------------------------------


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a JSON copy of a mart to a fresh folder (one object per row, NULLs written out)."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reload a JSON snapshot with the mart's declared schema; no input table is read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as display text: dates YYYY-MM-DD, integers and rounded amounts in plain digits, NULL as ''."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.DecimalType):
            text = F.expr(f"cast(`{f.name}` as string)")
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(f.name))
    return df.select(*cols)


_CSV = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def export_table(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """Delimited text export: header line, the frame's column order, NULL as blank.

    ``order_by`` sorts rows ascending with NULLs first across the output
    files (a range-partitioned sort, done only at export).
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    as_text(df).write.mode("errorifexists").options(**_CSV).csv(path)
    return path


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as text (blank fields as '')."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    back = spark.read.schema(schema).options(**_CSV).csv(path)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def to_json_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` plus ``json``: the whole row as one JSON object, dates as text, decimals as numbers, NULL as null."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast("double")
        fields.append(c.alias(f.name))
    return df.select(*keys, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


# --- published marts -------------------------------------------------------------------


@dataclass
class Commit:
    run_id: str
    as_of: str
    source: str
    rows: int
    snapshot: str
    parts: list[str]
    part_rows: list[int]


class PublishedMart:
    """A mart published under ``root/name`` as month folders of immutable versions plus a commit log.

    With ``part_col=None`` a version is a single folder, for small tables such as reports.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType, part_col: str | None = "month"):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.name = name
        self.schema = schema
        self.part_col = part_col

    @property
    def _log(self) -> str:
        return f"{self.path}/_commits"

    def latest(self) -> Commit | None:
        """The newest commit, or None before the first publish.

        Commit folders are named by UTC time, so the newest is the largest
        path: the log is listed (file names only, contents unread) and only
        that one record is read, however long the history grows.
        """
        try:
            listing = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.json")
                .load(self._log)
                .select("path")
            )
            newest = listing.agg(F.max("path")).first()[0]
        except Exception as exc:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        if newest is None:
            return None
        r = self.spark.read.schema(COMMIT_SCHEMA).json(newest).first()
        return Commit(r.run_id, r.as_of, r.source, r.rows, r.snapshot, list(r.parts or []), list(r.part_rows or []))

    def read(self, commit: Commit | None = None) -> DataFrame:
        """The live version (or the version of ``commit``): a union of its month folders."""
        c = commit or self.latest()
        if c is None or not c.parts:
            return self.spark.createDataFrame([], self.schema)
        return self._read_parts(c.parts)

    def _read_parts(self, parts: list[str]) -> DataFrame:
        """Union of month folders; each version folder is read once with its own base path."""
        by_version: dict[str, list[str]] = {}
        for p in parts:
            by_version.setdefault(p.rsplit("/", 1)[0], []).append(p)
        frames = [
            self.spark.read.schema(self.schema).option("basePath", v).parquet(*ps).select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
            )
            for v, ps in sorted(by_version.items())
        ]
        return reduce(DataFrame.unionByName, frames)

    def _months_written(self, version_dir: str) -> dict[str, int]:
        """Month folders of a freshly written version with their row counts (one small row per month)."""
        if self.part_col is None:
            return {version_dir: self.spark.read.schema(self.schema).parquet(version_dir).count()}
        try:
            found = (
                self.spark.read.schema(self.schema).parquet(version_dir).groupBy(self.part_col).count().collect()
            )
        except Exception as exc:
            if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
                return {}
            raise
        return {f"{version_dir}/{self.part_col}={r[0].isoformat()}": r[1] for r in found}

    def publish(
        self,
        df: DataFrame,
        as_of: dt.date,
        source: str,
        replace_from: dt.date | None = None,
        run_id: str | None = None,
        snapshot: bool = True,
    ) -> Commit:
        """Write ``df`` as a new version and commit it.

        With ``replace_from`` only months on or after it are replaced (rows of
        ``df`` before it are ignored and older months keep their folders);
        otherwise the whole mart is replaced.  The JSON snapshot of the
        resulting mart is written before the commit.
        """
        run_id = run_id or new_run_id(as_of)
        # Folders are unique per attempt: a retried publish (for example a replayed
        # stream batch that died before committing) never collides with its own leftovers.
        attempt = f"{run_id}-{uuid.uuid4().hex[:8]}"
        version = f"{self.path}/v={attempt}"
        data = df.select(*[f.name for f in self.schema.fields])
        if replace_from is not None:
            data = data.where(F.col(self.part_col) >= F.lit(replace_from))
        writer = data.write.mode("errorifexists")
        (writer.partitionBy(self.part_col) if self.part_col else writer).parquet(version)
        counts = self._months_written(version)
        if replace_from is not None:
            prev = self.latest()
            cutoff = f"{self.part_col}={replace_from.isoformat()}"
            if prev is not None:
                for p, n in zip(prev.parts, prev.part_rows or [None] * len(prev.parts)):
                    if p.rsplit("/", 1)[-1] < cutoff:
                        counts[p] = n
        parts = sorted(counts, key=lambda p: p.rsplit("/", 1)[-1])
        part_rows = [counts[p] for p in parts]
        live = self._read_parts(parts) if parts else self.spark.createDataFrame([], self.schema)
        rows = sum(part_rows) if None not in part_rows else live.count()
        snapshot_path = f"{self.path}/snapshot-{attempt}" if snapshot else None
        if snapshot_path:
            write_snapshot(live, snapshot_path)
        commit = Commit(run_id, as_of.isoformat(), source, rows, snapshot_path, parts, part_rows)
        self._append_commit(commit)
        return commit

    def _append_commit(self, c: Commit) -> None:
        row = (dt.datetime.now(dt.timezone.utc), c.run_id, c.as_of, c.source, c.rows, c.snapshot, c.parts, c.part_rows)
        record = self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1)
        record.write.mode("errorifexists").json(f"{self._log}/{row[0].strftime('%Y%m%dT%H%M%S%f')}-{c.run_id}")


class PublishedExport(PublishedMart):
    """A text export that each run replaces: readers follow the last complete one."""

    def publish(self, df: DataFrame, as_of: dt.date, source: str, order_by: list[str] | None = None) -> Commit:
        run_id = new_run_id(as_of)
        path = export_table(df, f"{self.path}/{run_id}", order_by)
        commit = Commit(run_id, as_of.isoformat(), source, 0, path, [], [])
        self._append_commit(commit)
        return commit

    def read(self, commit: Commit | None = None) -> DataFrame:
        return read_export(self.spark, (commit or self.latest()).snapshot, self.schema.names)


class RunLog(PublishedMart):
    """Starts and ends of runs that publish several marts, kept like a mart's commits."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        super().__init__(spark, root, f"_{name}", T.StructType())

    def start(self, as_of: dt.date, source: str) -> str:
        run_id = new_run_id(as_of)
        self._append_commit(Commit(run_id, as_of.isoformat(), source, 0, None, [], []))
        return run_id

    def finish(self, run_id: str, as_of: dt.date, source: str) -> None:
        self._append_commit(Commit(run_id, as_of.isoformat(), source, 1, None, [], []))

    def unfinished(self, as_of: dt.date, source: str) -> str | None:
        """The id of the last run, if it has not finished and had the same inputs and date."""
        last = self.latest()
        return last.run_id if last and not last.rows and (last.as_of, last.source) == (as_of.isoformat(), source) else None
