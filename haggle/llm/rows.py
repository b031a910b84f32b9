"""Schema-agnostic helpers for packing rows into a struct, unpacking them and taking bounded samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _alias_columns(columns: dict[str, Column | str]) -> list[Column]:
    return [
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def pack_rows(df: DataFrame, **working_cols: Column | str) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add ``working_cols`` alongside it."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(working_cols))


def unpack_rows(df: DataFrame, **result_cols: Column | str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, replacing any columns with the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in names],
        *_alias_columns(result_cols)
    )


def bounded_sample(
    df: DataFrame, hash_col: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows``, selected and ordered by ``hash_col`` regardless of partitioning.

    Rows are prefiltered by a hash threshold, so the tasks emit only about ``2 * max_rows`` rows in total.
    """
    return (
        df.filter(F.pmod(hash_col, F.lit(max(total_rows, 1))) < 2 * max_rows)
        .orderBy(hash_col)
        .limit(max_rows)
    )
