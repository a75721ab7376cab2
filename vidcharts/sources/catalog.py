"""Named tables and views over existing files, so reports can be chained in SQL.

Registering a table only records a schema and a location in the session
catalog: the files stay where they are and nothing is copied.  Registering the
same name again drops the old definition first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def _options(options: Mapping[str, str]) -> str:
    return ", ".join(f"{_quote(k)} {_quote(v)}" for k, v in options.items())


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType | None,
    fmt: str = "csv",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Drop ``name`` if it exists and register it over the files at ``path``.

    ``schema`` may be None for self-describing formats such as Parquet.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = f" ({_ddl_columns(schema)})" if schema is not None else ""
    ddl = f"CREATE TABLE {name}{columns} USING {fmt}"
    if options:
        ddl += f" OPTIONS ({_options(options)})"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
    ddl += f" LOCATION {_quote(path)}"
    spark.sql(ddl)
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


# Options of the tab-separated chart files: NULL is written as \N, and a value
# holding a tab, a line break or a quote is quoted with inner quotes doubled.
TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def register_sql_views(**tables: DataFrame) -> list[str]:
    """Publish DataFrames as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
