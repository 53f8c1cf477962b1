"""A Parquet table with atomic, idempotent upserts."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopline.functions.columns import with_sql_columns
from hoopline.operators.skew import join_lookup
from hoopline.sources.filesystem import (
    exists,
    list_names,
    publish,
    read_text,
    get_size_bytes,
)
from hoopline.sources.tables import write_table

_MAX_DEFAULT_BUCKETS = 256
_MAX_PUSHED_VALUES = 1000

# A directory name under ``data/`` and the size in bytes of one bucket's data in it.
Run = tuple[str, int]


@dataclass(frozen=True)
class _Commit:
    """A complete snapshot of the table's state. ``runs`` lists each bucket's data directories, oldest first."""

    number: int
    version: int
    progress: str | None
    schema: dict
    runs: list[list[Run]]


@dataclass
class KeyedTable:
    """A hash-bucketed, merge-on-read table. Each bucket has a base run followed by delta runs.

    An upsert writes only its own rows to a new directory under ``data/``, then publishes a new snapshot in
    ``commits/``. Readers rely only on ``commits/``, so an interrupted write leaves the last snapshot intact.
    Files are never deleted or overwritten. Only one writer at a time is supported.

    The cost of a batch scales with the data it touches. ``rows_matching`` reads only the relevant buckets. When a
    bucket has more than ``compact_after`` runs, its newest runs are compacted. Compaction is size-tiered: older runs
    are included only while they are of comparable size, so small changes do not cause a large base to be rewritten.

    Rows are bucketed by ``cluster_by``, whose value must never change for a key, or by all key columns if it is unset.
    The first upsert fixes the bucket count: ``buckets``, or one per core by default. Use a single bucket if batches
    would touch every bucket anyway: without ``cluster_by``, rows are then written with no shuffle.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    cluster_by: str | None = None
    compact_after: int = 16
    buckets: int | None = None
    _seen: _Commit | None = field(default=None, init=False, repr=False)

    def version(self) -> int | None:
        """Return the version of the last committed upsert, or ``None`` if there are no commits."""
        commit = self._latest()
        return commit and commit.version

    def progress(self) -> str | None:
        """Return the input progress marker recorded by the last committed upsert."""
        commit = self._latest()
        return commit and commit.progress

    def has_applied(self, version: int) -> bool:
        current_version = self.version()
        return current_version is not None and current_version >= version

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        commit = self._latest()
        if commit is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        bucket_ids = range(len(commit.runs)) if buckets is None else buckets
        merged_df = self._merged(
            commit, {bucket: commit.runs[bucket] for bucket in bucket_ids}
        )
        return merged_df.filter("NOT _deleted").drop("_version", "_deleted")

    def rows_matching(
        self, lookup_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame | None:
        """Return the stored rows that match ``lookup_df`` on ``columns``, or ``None`` if there are no commits."""
        commit = self._latest()
        if commit is None:
            return None
        bucket_ids = None
        if set(self._bucket_columns) <= set(columns):
            bucket_ids = [
                bucket
                for (bucket,) in lookup_df.select(self._bucket(commit))
                .distinct()
                .collect()
            ]
        stored_df = self.read(bucket_ids)
        if self.cluster_by in columns:
            values = [
                row[0]
                for row in lookup_df.select(self.cluster_by)
                .distinct()
                .take(_MAX_PUSHED_VALUES + 1)
            ]
            if len(values) <= _MAX_PUSHED_VALUES and None not in values:
                stored_df = stored_df.filter(F.col(self.cluster_by).isin(values))
        return join_lookup(
            stored_df,
            lookup_df.select(*columns).distinct(),
            columns,
            "left_semi",
            match_nulls=True,
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int,
        delete_where: str = "false",
        progress: str | None = None,
    ) -> None:
        """Upsert ``rows`` by key, deleting the keys whose new row matches ``delete_where``.

        Each new row replaces all stored rows for its key. Keys must be unique, except in the first upsert, which
        creates the table. A version at or below the table's current one is skipped, so replaying a batch is a no-op.
        """
        if self.has_applied(version):
            return
        rows = with_sql_columns(
            rows, _version=f"bigint({version})", _deleted=delete_where
        )
        last_commit = self._latest()
        if last_commit is None:
            buckets = self.buckets or min(
                self.spark.sparkContext.defaultParallelism, _MAX_DEFAULT_BUCKETS
            )
            rows, last_commit = rows.filter("NOT _deleted"), _Commit(
                -1, version, None, rows.schema.jsonValue(), [[]] * buckets
            )
        commit = self._compacted(self._extended(last_commit, rows))
        commit = replace(
            commit, number=last_commit.number + 1, version=version, progress=progress
        )
        publish(
            self.spark, self._commit_path(commit.number), json.dumps(asdict(commit))
        )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted data directories for a retention job to delete while no writer is running."""
        commit = self._latest()
        referenced = (
            {name for runs in commit.runs for name, _ in runs} if commit else set()
        )
        unreferenced = set(list_names(self.spark, f"{self.path}/data")) - referenced
        return [f"{self.path}/data/{name}" for name in sorted(unreferenced)]

    @property
    def _bucket_columns(self) -> Sequence[str]:
        return [self.cluster_by] if self.cluster_by else self.keys

    def _bucket(self, commit: _Commit) -> Column:
        schema = StructType.fromJson(commit.schema)
        cast_columns = [
            F.col(name).cast(schema[name].dataType) for name in self._bucket_columns
        ]
        return F.pmod(F.xxhash64(*cast_columns), len(commit.runs))

    def _merged(self, commit: _Commit, runs: Mapping[int, Sequence[Run]]) -> DataFrame:
        """Merge the given runs of each bucket and return the latest row per key, including tombstones."""

        def get_run_paths(run_slice: slice) -> list[str]:
            return [
                f"{self.path}/data/{name}/_bucket={bucket}"
                for bucket in runs
                for name, _ in runs[bucket][run_slice]
            ]

        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        base_df = reader.parquet(*get_run_paths(slice(1)))
        delta_paths = get_run_paths(slice(1, None))
        if not delta_paths:
            return base_df
        deltas = reader.parquet(*delta_paths)
        version_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        latest_deltas = (
            deltas.withColumn("_age", F.row_number().over(version_window))
            .filter("_age = 1")
            .drop("_age")
        )
        return join_lookup(
            base_df, deltas.select(*self.keys), self.keys, "left_anti", match_nulls=True
        ).unionByName(latest_deltas)

    def _extended(self, commit: _Commit, rows: DataFrame) -> _Commit:
        """Write ``rows`` as a new run and return a commit with that run appended to each affected bucket."""
        run_id, runs = uuid.uuid4().hex, list(commit.runs)
        run_dir = f"{self.path}/data/{run_id}"
        for bucket in self._write_buckets(commit, rows, run_dir):
            runs[bucket] = [
                *runs[bucket],
                (run_id, get_size_bytes(self.spark, f"{run_dir}/_bucket={bucket}")),
            ]
        return replace(commit, runs=runs)

    def _write_buckets(
        self, commit: _Commit, rows: DataFrame, run_dir: str
    ) -> list[int]:
        """Write ``rows`` partitioned by bucket and return the IDs of the buckets that received rows."""
        if len(commit.runs) == 1 and not self.cluster_by:
            # Avoid a partitioned write, which may sort all rows even when the partition column is constant.
            return [] if write_table(rows, f"{run_dir}/_bucket=0").isEmpty() else [0]
        bucketed_df = rows.withColumn("_bucket", self._bucket(commit)).hint(
            "rebalance", F.col("_bucket")
        )
        bucketed_df.sortWithinPartitions(
            "_bucket", *self._bucket_columns
        ).write.parquet(run_dir, partitionBy="_bucket")
        entries = list_names(self.spark, run_dir)
        return [
            int(entry.removeprefix("_bucket="))
            for entry in entries
            if entry.startswith("_bucket=")
        ]

    def _compacted(self, commit: _Commit) -> _Commit:
        retained_runs = list(commit.runs)
        runs_to_compact = {}
        for bucket, runs in enumerate(commit.runs):
            if len(runs) > self.compact_after:
                start = len(runs) - 2
                while start and runs[start - 1][1] <= sum(
                    size for _, size in runs[start:]
                ):
                    start -= 1
                retained_runs[bucket], runs_to_compact[bucket] = (
                    runs[:start],
                    runs[start:],
                )
        if not runs_to_compact:
            return commit
        # Keep tombstones for as long as an older run could still contain the deleted key.
        has_older_runs = self._bucket(commit).isin(
            [bucket for bucket in runs_to_compact if retained_runs[bucket]]
        )
        rows = self._merged(commit, runs_to_compact).filter(
            ~F.col("_deleted") | has_older_runs
        )
        return self._extended(replace(commit, runs=retained_runs), rows)

    def _latest(self) -> _Commit | None:
        """Find the latest commit by exponential search. Commit numbers are contiguous, so no listing is needed."""
        last_seen = self._seen.number if self._seen else -1

        def is_commit_missing(offset: int) -> bool:
            return not exists(self.spark, self._commit_path(last_seen + offset))

        upper_bound = 1
        while not is_commit_missing(upper_bound):
            upper_bound *= 2
        if upper_bound > 1:
            number = (
                last_seen
                + bisect_left(
                    range(upper_bound), True, lo=upper_bound // 2, key=is_commit_missing
                )
                - 1
            )
            self._seen = _Commit(
                **json.loads(read_text(self.spark, self._commit_path(number)))
            )
        return self._seen

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number}.json"
