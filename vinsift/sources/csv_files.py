"""CSV export and re-import that keeps values exact.

Nulls are written as empty unquoted fields and empty strings as ``""``, so the
two stay distinct (a value that is exactly one NUL character would read back
as null); quotes are doubled; leading and trailing spaces are kept
(Spark trims them on write by default); output overwrites earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# On read, an unquoted empty field is reported as the NUL character and mapped
# to null, while a quoted empty field stays an empty string.
_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**_READ).schema(schema).csv(path)
