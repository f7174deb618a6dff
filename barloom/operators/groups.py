"""Data skew detection and skew-aware joins for groups that are too large for one task.

Most data is not skewed, in which case a plain window or join is the fastest plan. Operators therefore first estimate
the row count per key, which reads only the key columns and shuffles very little, and apply skew handling only to large
groups. The estimates only select the execution strategy: every row is processed and the result is the same either way.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from barloom.functions.frames import aggregate, create_literal_df
from barloom.functions.sql import literal, quoted

MAX_GROUP_ROWS_KEY = "spark.barloom.maxRowsPerGroup"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Expected sample size for a group at the row limit, which gives a size estimate accurate to about 5%.
SIZE_ESTIMATE_SAMPLE_ROWS = 400

# Maximum number of skewed keys to collect and broadcast.
MAX_LISTED = 10_000

MIN_SALTS = 64


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class Groups:
    """A table's grouping keys and its large groups, those with more than ``limit`` rows.

    ``largest`` holds the key values of up to ``MAX_LISTED`` large groups. If there are more, ``all_listed`` is false
    and the whole table is treated as large. ``large_rows`` is the number of rows treated as large.
    """

    keys: tuple[str, ...]
    measured_keys: tuple[str, ...]
    limit: int
    largest: tuple[tuple, ...] = ()
    large_rows: int = 0
    all_listed: bool = True

    @classmethod
    def measure(cls, frame: DataFrame, keys: Sequence[str]) -> "Groups":
        """Estimate rows per key by sampling. The result also applies to any table with at most as many rows per key."""
        fraction = min(
            SIZE_ESTIMATE_SAMPLE_ROWS / get_max_group_rows(frame.sparkSession), 1.0
        )
        sampled = frame.select(*keys).sample(fraction=fraction, seed=0)
        return cls.from_counts(
            aggregate(
                sampled, keys, {"_rows": f"bigint(count(*) / {literal(fraction)})"}
            )
        )

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "Groups":
        """Build from a DataFrame of the key columns followed by a row count column."""
        *keys, count_col = counts.columns
        large_groups = counts.filter(
            f"{count_col} > {get_max_group_rows(counts.sparkSession)}"
        )
        groups = cls.from_sizes(
            counts.sparkSession,
            keys,
            large_groups.orderBy(desc(count_col)).take(MAX_LISTED + 1),
        )
        return (
            groups
            if groups.all_listed
            else replace(groups, large_rows=counts.groupBy().sum(count_col).first()[0])
        )

    @classmethod
    def from_sizes(
        cls, spark: SparkSession, keys: Sequence[str], sizes: Sequence[Row | tuple] = ()
    ) -> "Groups":
        """Build from precomputed group sizes, each given as the key values followed by the row count."""
        limit = get_max_group_rows(spark)
        large_groups = sorted(
            (size for size in sizes if size[-1] > limit), key=lambda size: -size[-1]
        )
        skewed_keys = tuple(tuple(size[:-1]) for size in large_groups[:MAX_LISTED])
        return cls(
            tuple(keys),
            tuple(keys),
            limit,
            skewed_keys,
            sum(size[-1] for size in large_groups),
            len(large_groups) <= MAX_LISTED,
        )

    def refined(self, key: str, copies: int) -> "Groups":
        """Return the grouping after replicating each row ``copies`` times, once per value of an additional key."""
        return replace(
            self, keys=(*self.keys, key), large_rows=self.large_rows * copies
        )

    def listed(self, frame: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``largest``."""
        return self._match(frame, "left_semi")

    def unlisted(self, frame: DataFrame) -> DataFrame:
        """Return the rows whose key is not in ``largest``."""
        return self._match(frame, "left_anti")

    def _match(self, frame: DataFrame, how: str) -> DataFrame:
        skewed_keys = create_literal_df(
            frame.sparkSession,
            self.largest,
            frame.select(*self.measured_keys).schema.toNullable(),
        )
        return null_safe_join(frame, broadcast(skewed_keys), self.measured_keys, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, so that null keys match as they do in a GROUP BY."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        operator.and_, (expr(f"{key} <=> {alias}") for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_aware_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``dimension``, which has at most one row per key, to a fact table whose join keys may be skewed.

    Fact rows with skewed keys are not shuffled: their dimension rows, at most ``MAX_LISTED``, are broadcast. Spark's
    adaptive skew join is not a substitute, as it does not apply when one side comes directly from an aggregation.
    With more than ``MAX_LISTED`` skewed keys, this falls back to salting all fact rows.
    """
    keys = list(keys)
    groups = Groups.measure(facts, keys)
    if not groups.largest:
        return facts.join(dimension, keys, how)
    if not groups.all_listed:
        return salted_join(
            facts, dimension, keys, ", ".join(map(quoted, facts.columns)), how
        )
    broadcast_joined = groups.listed(facts).join(
        broadcast(groups.listed(dimension)), keys, how
    )
    return (
        groups.unlisted(facts).join(dimension, keys, how).unionByName(broadcast_joined)
    )


def salted(rows: DataFrame, hash_columns: str) -> DataFrame:
    """Add a ``salt`` column by hashing the given columns into at least as many buckets as shuffle partitions."""
    n_salts = max(
        MIN_SALTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.withColumn(
        "salt", expr(f"int(pmod(xxhash64({hash_columns}), {n_salts}))")
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hash_columns: str,
    how: str = "left",
) -> DataFrame:
    """Join on salted keys to distribute each key's fact rows across all tasks.

    A dimension row is replicated only for the salt values that occur with its key.
    """
    facts = salted(facts, hash_columns)
    replicated = facts.select(*keys, "salt").distinct().join(dimension, list(keys))
    return facts.join(replicated, [*keys, "salt"], how).drop("salt")
