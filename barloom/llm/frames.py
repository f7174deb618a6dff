"""DataFrame helpers shared by the corpus operators: join keys, materialization and skew-resistant aggregation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from barloom.functions.frames import aggregate, project
from barloom.functions.sql import quoted
from barloom.operators.groups import salted
from barloom.sources.storage import stage

TEXT = "coalesce(text, '')"
MAX_DOC_ID = 2**63 - 1
# Results are computed on narrow rows and joined back to the documents on these two keys. The variant key
# distinguishes rows that share a doc_id.
DOC_KEY = f"coalesce(cast(doc_id AS bigint), {MAX_DOC_ID})"
VARIANT_KEY = f"xxhash64({TEXT})"

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so it is evaluated only once even if nested lambdas reference it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def row_hash(rows: DataFrame) -> str:
    """Build an expression that hashes all columns. They are cast to strings because Spark cannot hash maps."""
    hash_inputs = (
        f"cast({name} AS string), {name} IS NULL" for name in map(quoted, rows.columns)
    )
    return f"xxhash64({', '.join(hash_inputs)})"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(
    frame: DataFrame, label: str, num_files: int | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and let Spark clean up its shuffle files, which are no longer needed.

    If ``num_files`` is far below the number of shuffle partitions, repartition first to avoid writing many small files.
    """
    if num_files and 4 * num_files <= get_shuffle_partitions(frame.sparkSession):
        frame = frame.repartition(num_files)
    conf = frame.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(frame, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def select_keyed_texts(docs: DataFrame, variant: str = VARIANT_KEY) -> DataFrame:
    """Project the documents to non-null ``doc``, ``variant`` and ``text`` columns."""
    return project(docs, [], {"doc": DOC_KEY, "variant": variant, "text": TEXT})


def apply_doc_results(
    docs: DataFrame,
    results: DataFrame,
    columns: Callable[[str], Mapping[str, Column]],
    variant: str = VARIANT_KEY,
) -> DataFrame:
    """Left-join ``results`` to the documents and add or replace the columns derived from them.

    ``results`` must have at most one row per ``doc`` and ``variant``. The ``columns`` callback receives the name of a
    struct column that holds the matching result row, or null if there is no match.
    """
    result_col = unique_column_name(docs, "found")
    join_condition = expr(
        f"{DOC_KEY} = {result_col}.doc AND {variant} = {result_col}.variant"
    )
    joined = docs.join(
        results.select(struct("*").alias(result_col)), join_condition, "left"
    )
    return joined.withColumns(dict(columns(result_col))).drop(result_col)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, tuple[str, str]],
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Add group-level aggregates to each row, using salting to spread skewed groups across tasks.

    Each entry in ``aggregates`` pairs a partial aggregate expression with the function that merges the partial results,
    such as ``("count(*)", "sum")``. Rows with the same ``salt_by`` value get the same salt. Only groups that satisfy
    ``having`` are joined back.
    """
    rows = salted(rows, salt_by)
    partials = aggregate(
        rows,
        [*keys, "salt"],
        {name: partial for name, (partial, _) in aggregates.items()},
    )
    merged = {
        name: f"{merge}({name}) OVER (PARTITION BY {', '.join(keys)})"
        for name, (_, merge) in aggregates.items()
    }
    return rows.join(
        project(partials, [*keys, "salt"], merged).filter(having), [*keys, "salt"], how
    ).drop("salt")
