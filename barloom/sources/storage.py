"""Helpers for paths on any Hadoop file system and for the shared directory that stores intermediate tables."""

import hashlib
import json
import tempfile
import uuid
from typing import Any

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from barloom.functions.sql import quoted

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._files.isDirectory(self._path)

    def matches_any(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def holds(self, text: str) -> bool:
        """Return whether this small text file exists and its content equals ``text``."""
        return self.exists() and self.read_text() == text

    def names(self) -> list[str]:
        """List the names of this directory's immediate children, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when the application exits."""
        temp_dir = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, creating parent directories as needed."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write a small JSON document."""
        self.write_text(json.dumps(document, indent=2))

    def read_json(self) -> Any:
        """Read a small JSON document."""
        return json.loads(self.read_text())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it if needed. MLlib also uses it to truncate lineage in long fits.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="barloom-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the checkpoint directory. It is deleted when the application exits."""
    return Location(spark, get_checkpoint_dir(spark)).new_temporary_folder(purpose)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or else a scratch directory that is deleted when the application exits."""
    return str(output_dir) if output_dir else create_scratch_dir(spark, "output")


def save_table(
    frame: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Overwrite an entire Parquet table and return a DataFrame that reads it back."""
    frame.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame that several steps read, so that it is computed only once.

    Unlike a cache, the Parquet copy survives executor loss, and each reader scans only the columns it needs.
    """
    return save_table(frame, f"{create_scratch_dir(frame.sparkSession, purpose)}/rows")


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions and their order. The files are deleted on application exit."""
    get_checkpoint_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    Location(frame.sparkSession, checkpoint_path)._remove_at_exit()
    return checkpointed_df


def remove_checkpoint_at_exit(rdd: RDD) -> None:
    """Mark the checkpoint files that this application wrote for the RDD, if any, for deletion on exit."""
    if rdd.isCheckpointed():
        Location(SparkSession.active(), rdd.getCheckpointFile())._remove_at_exit()


def count_input_files(frame: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(frame._jdf.inputFiles())


def fingerprint(*parts: object) -> str:
    """Return a short hash that changes whenever any of the given settings or checksums changes."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def compute_checksum(frame: DataFrame) -> str:
    """Compute a checksum of a DataFrame's column names and rows, independent of row order and partitioning."""
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, frame.columns)
    )
    row_hashes = frame.selectExpr(
        f"cast(xxhash64({hash_args}) AS decimal(38, 0)) AS hash"
    )
    return fingerprint(
        frame.columns, *row_hashes.selectExpr("count(*)", "sum(hash)").first()
    )
