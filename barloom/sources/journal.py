"""Tables backed by a commit log, so that a failed or retried write neither loses nor duplicates rows.

Each commit is an ordinary Spark write to its own directory, followed by an empty marker file. Readers see only
commits that have a marker, and those are never rewritten. A table supports one writer at a time.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from barloom.functions.frames import aggregate, extend, project, create_literal_df
from barloom.functions.sql import quoted
from barloom.sources.storage import Location

# Spark can broadcast up to this many keys. For larger key sets, rows are first pre-filtered by hash bucket.
FEW_KEYS = 100_000
SLOTS = 1 << 22


def month_partition_expr(date: str) -> str:
    """Return a SQL expression for a date's month index across years, used to partition tables keyed by date."""
    return f"(year({date}) * 12 + month({date}))"


class Commit(NamedTuple):
    """A completed write."""

    number: int
    kind: str
    path: str


class CommitLog:
    """The log of completed commits in one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._held: list[Commit] | None = None

    def hold(self) -> None:
        """Cache the commit list so that a long-running writer, such as a stream, never lists the directory again."""
        self._held = self.steps()

    def steps(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        if self._held is not None:
            return sorted(self._held)
        commits = []
        for name in Location(self.spark, f"{self.path}/_finished").names():
            kind, commit_id = name.split("-", 1)
            commits.append(Commit(int(commit_id), kind, f"{self.path}/{name}"))
        return sorted(commits)

    def latest(self) -> int | None:
        """Return the ID of the latest commit, or None if there are no commits."""
        return max((commit.number for commit in self.steps()), default=None)

    def next_number(self) -> int:
        """Return the ID for the next commit."""
        return max((commit.number + 1 for commit in self.steps()), default=0)

    def find(self, kind: str, commit_id: int) -> Commit | None:
        """Return the given commit, or None if it has not completed."""
        name = f"{kind}-{commit_id:08d}"
        is_committed = Location(self.spark, f"{self.path}/_finished/{name}").exists()
        return Commit(commit_id, kind, f"{self.path}/{name}") if is_committed else None

    def add(
        self, kind: str, write_fn: Callable[[str], None], commit_id: int | None = None
    ) -> Commit:
        """Write the next commit, or the given one, with ``write_fn``. Skip the write if it is already committed."""
        commit_id = self.next_number() if commit_id is None else commit_id
        name = f"{kind}-{commit_id:08d}"
        commit = Commit(commit_id, kind, f"{self.path}/{name}")
        if not self.find(kind, commit_id):
            write_fn(commit.path)
            Location(self.spark, f"{self.path}/_finished/{name}").write_text("")
            if self._held is not None:
                self._held.append(commit)
        return commit

    def read(
        self, steps: Sequence[Commit], schema: StructType, **options: str
    ) -> DataFrame:
        """Read the rows of the given commits, as Parquet unless the options specify another format."""
        if not steps:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.format("parquet").load(
            [commit.path for commit in steps], schema=schema, **options
        )


class AppendTable:
    """An append-only table. Streams pass their batch ID as the commit ID, which makes appends exactly-once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.journal = CommitLog(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._options = {"format": file_format, **(options or {})}

    def append(self, rows: DataFrame, commit_id: int | None = None) -> DataFrame:
        """Append rows in a single commit and return them as stored. Existing files are not modified."""
        writer = project(rows, self.schema.names, {}).write.mode("overwrite")
        return self._read(
            [
                self.journal.add(
                    "batch", lambda path: writer.save(path, **self._options), commit_id
                )
            ]
        )

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(rows.join(self.read(), list(keys), "left_anti"))

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(self.journal.steps())

    def read_step(self, commit_id: int) -> DataFrame:
        """Read the rows of one commit. The result is empty if the commit has not completed."""
        commit = self.journal.find("batch", commit_id)
        return self._read([commit] if commit else [])

    def _read(self, steps: Sequence[Commit]) -> DataFrame:
        return self.journal.read(steps, self.schema, **self._options)


class KeyedTable:
    """A merge-on-read Parquet table with one row per key. Keys must not be null.

    ``partition`` is a low-cardinality integer expression over the keys, such as the month. An upsert writes only the
    changed rows, and a read merges them with the snapshots of the requested partitions. Every ``snapshot_every``
    upserts, the affected partitions are compacted into a new snapshot to keep reads cheap.

    ``changes_by`` names a key column whose rows tend to change together, such as the symbol. However many keys are
    changed or looked up, only stored rows that share both that value and the partition with one of them are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        snapshot_every: int = 20,
        partition: str = "0",
        changes_by: str | None = None,
    ):
        self.spark = spark
        self.journal = CommitLog(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.partition = partition
        self.changes_by = changes_by
        self._step_sizes: dict[Commit, int] = {}

    def version(self) -> int | None:
        """Return the ID of the latest commit, or None if the table has never been written."""
        return self.journal.latest()

    def replace(
        self,
        rows: DataFrame,
        commit_id: int | None = None,
        partitions: Collection[int] | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``.

        If ``gather`` is false, the rows are not shuffled and each task writes a file to every partition it has rows for.
        """
        manifest = {} if partitions is None else self._homes()
        retained = {
            part: snapshot
            for part, snapshot in manifest.items()
            if part not in partitions
        }

        def write_snapshot(path: str) -> None:
            output_df = project(rows, self.schema.names, {"part": self.partition})
            output_df = output_df.hint("rebalance", "part") if gather else output_df
            output_df.sortWithinPartitions("part", *self.keys).write.parquet(
                path, mode="overwrite", partitionBy="part"
            )
            written = dict.fromkeys(self._parts_in(path), path.rpartition("/")[2])
            Location(self.spark, f"{path}/_homes.json").write_json(retained | written)

        self.journal.add("snapshot", write_snapshot, commit_id)

    def upsert(
        self, rows: DataFrame, commit_id: int | None = None, delete_where: str = "FALSE"
    ) -> DataFrame:
        """Insert or update rows and return them as stored. The input must have at most one row per key.

        Rows that match ``delete_where`` delete their key instead.
        """
        commit_id = self.journal.next_number() if commit_id is None else commit_id
        changes_df = project(
            rows,
            self.schema.names,
            {"_deleted": delete_where, "_step": f"bigint({commit_id})"},
        )
        commit = self.journal.add(
            "changes", changes_df.write.mode("overwrite").parquet, commit_id
        )
        uncompacted = self._open_changes()
        if len(uncompacted) >= self.snapshot_every and uncompacted[-1] == commit:
            affected_partitions = self.partitions_among(self._read_changes(uncompacted))
            self.replace(
                self.read(affected_partitions), commit.number, affected_partitions
            )
        return project(
            self._read_changes([commit]).filter("NOT _deleted"), self.schema.names, {}
        )

    def upsert_changed(self, rows: DataFrame) -> DataFrame:
        """Upsert only new or changed rows and return them."""
        return self.upsert(project(rows, self.schema.names, {}).subtract(self.read()))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current row for each key. If ``partitions`` is given, all other partitions are pruned."""
        manifest = {
            part: snapshot
            for part, snapshot in self._homes().items()
            if partitions is None or part in partitions
        }
        paths = [
            f"{self.journal.path}/{snapshot}/part={part}"
            for part, snapshot in manifest.items()
        ]
        base_df = (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self.journal.read([], self.schema)
        )
        uncompacted = self._open_changes()
        if not uncompacted:
            return base_df
        changes_df = self._read_changes(uncompacted)
        if partitions is not None:
            changes_df = changes_df.filter(expr(self.partition).isin(list(partitions)))
        latest_df = changes_df
        if len(uncompacted) > 1:
            rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, self.keys))} ORDER BY _step DESC)"
            latest_df = extend(changes_df, {"_age": rank_expr}).filter("_age = 1")
        current_df = project(latest_df.filter("NOT _deleted"), self.schema.names, {})
        if not paths:
            return current_df
        if self.changes_by and self._rows_in(uncompacted) > FEW_KEYS:
            current_df = current_df.unionByName(
                self._match_slots(base_df, changes_df, "left_anti")
            )
            base_df = self._match_slots(base_df, changes_df, "left_semi")
        return current_df.unionByName(base_df.join(changes_df, self.keys, "left_anti"))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows for ``keys_df``. Spark broadcasts a small key set, which avoids a table shuffle."""
        key_counts = dict(
            aggregate(
                project(keys_df, [], {"part": self.partition}),
                ["part"],
                {"n": "count(*)"},
            ).collect()
        )
        candidates_df = self.read(key_counts.keys() - {None})
        if self.changes_by and sum(key_counts.values()) > FEW_KEYS:
            candidates_df = self._match_slots(candidates_df, keys_df, "left_semi")
        return candidates_df.join(
            keys_df.select(*self.keys).distinct(), self.keys, "left_semi"
        )

    def partitions(self) -> list[int]:
        """Return the partitions that may contain rows."""
        return sorted(
            {
                *self._homes(),
                *self.partitions_among(self._read_changes(self._open_changes())),
            }
        )

    def partitions_among(
        self, rows: DataFrame, partition: str | None = None
    ) -> set[int]:
        """Return the distinct non-null partition values of ``rows``, using the ``partition`` expression if given."""
        return {
            part
            for (part,) in rows.selectExpr(partition or self.partition)
            .distinct()
            .collect()
        } - {None}

    def changed_keys(self, after: int, deleted_only: bool = False) -> DataFrame:
        """Return the keys changed since version ``after``, or with ``deleted_only`` those deleted at any point since."""
        commits = [
            commit
            for commit in self.journal.steps()
            if commit.kind == "changes" and commit.number > after
        ]
        return (
            self._read_changes(commits)
            .filter("_deleted" if deleted_only else "TRUE")
            .select(*self.keys)
            .distinct()
        )

    def superseded(self, consumed_version: int | None = None) -> list[str]:
        """Return the directories that new reads no longer use, so that the table's owner can clean them up.

        Changes after ``consumed_version`` are excluded, because a downstream table still needs them to refresh.
        """
        manifest = self._homes()
        uncompacted = self._open_changes()
        obsolete_paths = []
        for commit in self.journal.steps():
            if commit.kind == "snapshot":
                replaced = (
                    part
                    for part in self._parts_in(commit.path)
                    if not commit.path.endswith(manifest.get(part, "/"))
                )
                obsolete_paths += [f"{commit.path}/part={part}" for part in replaced]
            elif commit not in uncompacted and (
                consumed_version is None or commit.number <= consumed_version
            ):
                obsolete_paths.append(commit.path)
        return obsolete_paths

    def _match_slots(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Broadcast-join ``rows`` to the hash buckets of ``keys`` (at most ``SLOTS``), so ``rows`` is not shuffled."""
        bucket_expr = (
            f"pmod(xxhash64({quoted(self.changes_by)}, {self.partition}), {SLOTS})"
        )
        buckets_df = project(keys, [], {"_slot": bucket_expr}).distinct()
        return rows.join(broadcast(buckets_df), expr(f"{bucket_expr} = _slot"), how)

    def _rows_in(self, steps: Sequence[Commit]) -> int:
        """Count the rows in the given change commits. Commits are immutable, so each count is cached."""
        cached = self._step_sizes
        self._step_sizes = {
            c: cached[c] if c in cached else self._read_changes([c]).count()
            for c in steps
        }
        return sum(self._step_sizes.values())

    def _homes(self) -> dict[int, str]:
        """Read the manifest that maps each partition to the snapshot containing it."""
        snapshots = [
            commit for commit in self.journal.steps() if commit.kind == "snapshot"
        ]
        manifest = (
            Location(self.spark, f"{snapshots[-1].path}/_homes.json").read_json()
            if snapshots
            else {}
        )
        return {int(part): snapshot for part, snapshot in manifest.items()}

    def _parts_in(self, path: str) -> list[int]:
        return [
            int(name.removeprefix("part="))
            for name in Location(self.spark, path).names()
            if "=" in name
        ]

    def _open_changes(self) -> list[Commit]:
        """Return the change commits made since the latest snapshot."""
        commits = self.journal.steps()
        snapshot_version = max(
            (commit.number for commit in commits if commit.kind == "snapshot"),
            default=-1,
        )
        return [commit for commit in commits if commit.number > snapshot_version]

    def _read_changes(self, steps: Sequence[Commit]) -> DataFrame:
        return self.journal.read(
            steps,
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_step", "long"),
        )
