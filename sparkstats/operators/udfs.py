"""User-function surfaces: vectorized scalar functions, grouped pandas
functions, line-oriented scripts and map-then-reduce with user code."""

from collections.abc import Callable, Sequence
from typing import Any, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def map_column(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], return_type: str,
               name: str | None = None) -> DataFrame:
    """Apply a pandas Series -> Series function in Arrow batches."""
    udf = pandas_udf(fn, return_type)
    return df.withColumn(name or col, udf(F.col(col)))


def grouped_apply(df: DataFrame, keys: Sequence[str], fn: Callable[[tuple, Iterator[pd.DataFrame]], pd.DataFrame], schema: str) -> DataFrame:
    """``fn(key, pieces)`` for every group, which comes in pieces of bounded size.

    The function keeps what it needs of each piece, so a group need not fit
    in memory.  The order of rows is not defined.
    """
    def apply(key: tuple[Any, ...], pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield fn(key, pieces)

    return df.groupBy(*keys).applyInPandas(apply, schema)


def script_transform(df: DataFrame, cols: Sequence[str], command: str, out_schema: str, view: str = "_transform_input") -> DataFrame:
    """Pipe tab-separated rows through a user program; any number of rows may come back."""
    df.select(*cols).createOrReplaceTempView(view)
    fmt = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' NULL DEFINED AS '\\\\N'"
    cols_sql = ", ".join(f"`{c}`" for c in cols)
    return df.sparkSession.sql(f"SELECT TRANSFORM({cols_sql}) {fmt} USING '{command}' AS ({out_schema}) {fmt} FROM {view}")


def map_group_reduce(df: DataFrame, mapper: Callable[[pd.DataFrame], pd.DataFrame], keys: Sequence[str],
                     merge: Callable[[pd.DataFrame], pd.DataFrame], schema: str, most_rows: int = 200_000) -> DataFrame:
    """A one-to-many user function, whose rows are merged to one for each key.

    ``mapper`` turns a batch of ``df`` into rows of ``schema``.  ``merge``
    takes such rows and returns one per key, of the same columns; it must give
    the same result whatever rows are merged first.  Every task merges its own
    rows before the shuffle, so a frequent key sends one row from each task
    (more only if a task holds over ``most_rows`` keys), and those are merged
    piece by piece.
    """
    def map_and_merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = mapper(batch)
            held = merge(rows if held is None else pd.concat([held, rows]))
            if len(held) > most_rows:
                yield held
                held = None
        if held is not None:
            yield held

    def merge_pieces(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for piece in pieces:
            held = merge(piece if held is None else pd.concat([held, piece]))
        yield held

    return df.mapInPandas(map_and_merge, schema).groupBy(*keys).applyInPandas(merge_pieces, schema)
