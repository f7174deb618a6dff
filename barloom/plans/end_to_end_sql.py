"""DuckDB reference query for the feature table built from raw files."""

from barloom.plans.ingest_sql import FILE_BARS
from barloom.plans.inputs_sql import feature_table_sql, numbered_bars_sql

FILE_FEATURES = feature_table_sql(numbered_bars_sql(f"({FILE_BARS})"))
