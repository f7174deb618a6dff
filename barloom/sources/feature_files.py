"""Read and write the feature table as CSV with a header, the export format for downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Symbols are matched exactly, so their whitespace, quotes and line breaks must round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task per file), so cap each file at roughly one input split.
ROWS_PER_FILE = 250_000


def write_feature_csv(df: DataFrame, path: str) -> None:
    """Write the feature table as CSV, overwriting ``path``. Doubles are written at full precision."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_feature_csv(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the feature table from CSV, failing on a header/schema mismatch instead of silently misaligning columns."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, schema=schema, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .fillna("", ["symbol"])
    )
