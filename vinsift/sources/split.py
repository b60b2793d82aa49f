"""Tables written in one job, with one folder for each combination of key values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from vinsift.sources import fs


def folder(path: str, **keys: str) -> str:
    """The folder of ``path`` that holds the rows with these key values."""
    return "/".join([path, *(f"{name}={value}" for name, value in keys.items())])


def write_split(df: DataFrame, path: str, keys: Mapping[str, Sequence[str]], kind: str = "parquet",
                options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` to the new folder ``path``, split by the columns and values of ``keys``.

    Combinations without rows get an empty table, so that each folder can be read by itself.
    """
    df.write.partitionBy(*keys).format(kind).options(**(options or {})).save(path)
    rest = df.drop(*keys).schema
    for values in product(*keys.values()):
        one = folder(path, **dict(zip(keys, values)))
        if not fs.exists(df.sparkSession, one):
            df.sparkSession.createDataFrame([], rest).write.format(kind).options(**(options or {})).save(one)
