"""Test data builders and assertion helpers. All listings and pages are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haggle.definitions import get_sql_definition
from haggle.schemas import FEED_COLUMNS, TABLE_SCHEMAS
from haggle.settings import SITE

NOON = datetime(2024, 3, 18, 12)

OFFER_FIELDS = {
    "title": ("STRING", "phone"),
    "context": ("STRING", "body"),
    "source": ("STRING", "app"),
    "model": ("STRING", "iPhone14"),
    "feature_list": ("STRING", "['128GB']"),
    "storage_gb": ("INT", 128),
    "grade": ("STRING", "plain"),
    "battery": ("INT", 90),
    "offer_date": ("DATE", NOON.date()),
    "date_precision": ("STRING", "day"),
    "price": ("INT", 800_000),
    "status": ("INT", 0),
    "location": ("STRING", "-"),
}


def _to_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    ddl = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def write_table(path: Path, table_name: str, rows: Iterable[tuple | dict]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table_name]), path)


def create_data_folder(path: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to a directory and return its path. Unspecified tables are empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            path / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(path)


def evaluate(
    spark: SparkSession,
    expression: Column,
    inputs: Iterable,
    schema: str = "text STRING",
) -> list:
    """Evaluate a column expression on each input and return the results in input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in make_dataframe(spark, rows, schema).select(expression).collect()
    ]


def feed_row(**changes: str | None) -> dict:
    """Build a raw feed row with valid defaults, overridden by ``changes``."""
    defaults = (
        "아이폰14 128GB",
        "배터리 90%",
        "800000",
        "2024.03.15",
        "서울",
        "0",
        None,
    )
    return (
        dict(zip(FEED_COLUMNS, defaults))
        | {"source": "app", "file_name": "iphone14_app.csv"}
        | changes
    )


def make_raw_feed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a raw feed DataFrame whose rows can come from any source."""
    return make_dataframe(spark, rows, f"source STRING, {TABLE_SCHEMAS['feed_app']}")


def make_offers(spark: SparkSession, changes: Iterable[dict]) -> DataFrame:
    """Create one offer per dict of overrides in ``changes``. Each offer has a unique body by default."""
    defaults = {name: value for name, (_, value) in OFFER_FIELDS.items()}
    rows = [
        defaults | {"context": f"body {index}"} | overrides
        for index, overrides in enumerate(changes)
    ]
    return make_dataframe(
        spark,
        rows,
        ", ".join(
            f"{name} {data_type}" for name, (data_type, _) in OFFER_FIELDS.items()
        ),
    )


def make_product_html(
    title="아이폰14",
    price="800,000원",
    meta="3일 전 · 조회 1",
    article="<p>본문</p>",
    gallery='<img src="/1.jpg">',
) -> str:
    """Build product page HTML that matches the site's layout."""
    header = (
        f"<div><div><h1>{title}</h1></div><div>{price}</div><div>{meta}</div></div>"
    )
    return (
        f'<div class="col-span-1">{gallery}</div>{header}<article>{article}</article>'
    )


def make_product_fetch(
    listing_id: int,
    fetched_at: datetime = NOON,
    price: int = 800_000,
    sold: bool = False,
    **html_overrides: str,
) -> tuple:
    """Build a record for a successful product page fetch."""
    gallery = '<img src="/1.jpg">' + (
        '<div class="absolute">판매완료</div>' if sold else ""
    )
    return (
        f"{SITE.product_prefix}{listing_id}",
        make_product_html(price=f"{price:,}원", gallery=gallery, **html_overrides),
        fetched_at,
    )


def make_failed_fetch(listing_id: int, fetched_at: datetime = NOON) -> tuple:
    """Build a record for a failed product page fetch, with null HTML."""
    return f"{SITE.product_prefix}{listing_id}", None, fetched_at


def make_search_fetch(
    listing_ids: Iterable[int], fetched_at: datetime = NOON, page: int = 1
) -> tuple:
    """Build a search page fetch record for the query ``phone`` in the lowest price band."""
    items = "".join(
        f'<li><a href="/product/{listing_id}">item</a></li>'
        for listing_id in listing_ids
    )
    url = SITE.address + SITE.search_path % ("phone", page, 0, 499_999)
    return (
        url,
        f'<main><div class="w-full text"><ul class="grid">{items}</ul></div></main>',
        fetched_at,
    )


def run_reference_sql(
    query_name: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(get_sql_definition(query_name)))


def _sort_rows(rows: Iterable) -> list[tuple]:
    tuples = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
    return sorted(
        tuples,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats are compared approximately."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual) == len(expected)


def assert_matches_reference_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as its reference query."""
    expected = run_reference_sql(query_name, data_dir)
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert [data_type.id for data_type in actual.schema.types] == [
        data_type.id for data_type in expected.schema.types
    ]
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
