"""Tests for reading and writing CSV feeds and delivery files. The malformed files are synthetic."""

import codecs
import csv
import io

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from haggle.plans.feeds import clean_product_files, read_cleaned_csv
from haggle.schemas import FEED_COLUMNS
from haggle.sources.csv_feeds import (
    BYTE_ORDER_MARK,
    read_feed_csv,
    read_product_feeds,
    write_feed_csv,
)
from haggle.sources.deliveries import restore_delivery_files, parse_delivery_records
from tests.support import assert_rows_equal, make_dataframe

CSV_FILES_SCHEMA = "file_path STRING, csv_text STRING"

_FIELD_STRATEGY = st.text(
    st.sampled_from(
        ['"', ",", "\n", "\r", "\\", " ", "\t", "#", "a", "가", "😊", BYTE_ORDER_MARK]
    ),
    max_size=6,
)
_RECORDS_STRATEGY = st.lists(
    st.tuples(*[_FIELD_STRATEGY] * len(FEED_COLUMNS)), min_size=3, max_size=10
)
_DIALECT_STRATEGY = st.fixed_dictionaries(
    {
        "lineterminator": st.sampled_from(["\n", "\r\n"]),
        "quoting": st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    }
)


def replace_empty_with_null(records):
    return [tuple(field or None for field in record) for record in records]


@given(_RECORDS_STRATEGY)
def test_feed_csv_round_trip(spark, tmp_path_factory, records):
    path = tmp_path_factory.mktemp("feed") / "feed.csv"
    write_feed_csv(
        make_dataframe(spark, records, "feed_site").select(*FEED_COLUMNS), str(path)
    )
    assert_rows_equal(
        read_feed_csv(spark, str(path)).select(*FEED_COLUMNS),
        replace_empty_with_null(records),
    )

    contents = [part.read_bytes() for part in path.glob("*.csv")]
    assert all(content.startswith(codecs.BOM_UTF8 + b"title,") for content in contents)
    parsed = [
        list(csv.reader(io.StringIO(content.decode(), newline="")))[1:]
        for content in contents
    ]
    assert_rows_equal([record for part in parsed for record in part], records)


@given(
    st.lists(
        st.tuples(
            _RECORDS_STRATEGY,
            st.permutations(FEED_COLUMNS),
            _DIALECT_STRATEGY,
            st.booleans(),
        ),
        min_size=2,
        max_size=5,
    )
)
def test_deliveries_are_read_in_any_dialect_and_column_order(spark, deliveries):
    files = []
    for records, columns, dialect, has_bom in deliveries:
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, columns, **dialect)
        writer.writeheader()
        writer.writerows(dict(zip(FEED_COLUMNS, record)) for record in records)
        files.append(("a_site.csv", BYTE_ORDER_MARK * has_bom + buffer.getvalue()))
    expected = replace_empty_with_null(
        record for records, *_ in deliveries for record in records
    )
    assert_rows_equal(
        parse_delivery_records(make_dataframe(spark, files, CSV_FILES_SCHEMA)).select(
            *FEED_COLUMNS
        ),
        expected,
    )


@given(st.lists(_RECORDS_STRATEGY, min_size=1, max_size=2), _DIALECT_STRATEGY)
@example([[(BYTE_ORDER_MARK, *"abcdef")]], {})
def test_part_files_are_read_unchanged_in_any_dialect(
    spark, tmp_path_factory, parts, dialect
):
    feed_dir = tmp_path_factory.mktemp("feed")
    for index, records in enumerate(parts):
        with open(
            feed_dir / f"{index}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file, **dialect).writerows([FEED_COLUMNS, (), *records, ()])
    feed_df = read_feed_csv(spark, str(feed_dir))
    assert_rows_equal(
        feed_df.select(*FEED_COLUMNS),
        replace_empty_with_null(record for records in parts for record in records),
    )


def clean_csv_parts(spark, base_dir, *parts):
    (base_dir / "iphone14_site.csv").mkdir()
    for index, text in enumerate(parts):
        (base_dir / "iphone14_site.csv" / f"{index}.csv").write_bytes(text.encode())
    return read_cleaned_csv(
        spark,
        clean_product_files(spark, str(base_dir), "iphone", 14, missing_ok=True).path,
    )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_cleaning_preserves_quoted_line_breaks_and_unescaped_quote(
    spark, tmp_path, caplog, end
):
    bodies = ['"a\r\nb"', '"a\nb"', '6.1" screen']
    lines = [
        "",
        ",".join(FEED_COLUMNS),
        *(f"phone,{body},500000,2024.03.15,,0,x" for body in bodies),
        "",
    ]
    cleaned_df = clean_csv_parts(spark, tmp_path, end.join(lines))
    assert_rows_equal(
        cleaned_df.select("context", "img_url"),
        [("a\r\nb", "x"), ("a\nb", "x"), ('6.1" screen', "x")],
    )
    assert "iphone14_app.csv is missing" in caplog.text


def test_mismatched_part_headers_raise_instead_of_swapping_columns(spark, tmp_path):
    csv_suffix = (
        "price,upload_date,location,status,img_url\na,b,500000,2024.03.15,,0,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        clean_csv_parts(
            spark,
            tmp_path,
            f"title,context,{csv_suffix}",
            f"context,title,{csv_suffix}",
        )


def test_parses_deliveries_with_ragged_rows_blank_lines_and_empty_files(spark):
    files = [
        (
            "in_box/a_b_app.csv",
            '\nprice,extra,title\r\n\r\n1\n2,x,5" screen,surplus\n\n""\n3,,last',
        ),
        ("empty_cafe.csv", ""),
        ("mark_cafe.csv", BYTE_ORDER_MARK),
        ("header_cafe.csv", "title,price\n"),
    ]
    records_df = parse_delivery_records(
        make_dataframe(spark, files, CSV_FILES_SCHEMA)
    ).select("source", "price", "title", "condition")
    assert_rows_equal(
        records_df,
        [
            ("app", "1", None, None),
            ("app", "2", '5" screen', None),
            ("app", None, None, None),
            ("app", "3", "last", None),
        ],
    )


def test_parser_tolerates_unclosed_quotes_and_large_fields(spark):
    large_field = '가"\n,' * 100_000
    files = [
        ("a_app.csv", 'title\ngood\n"never closed\nrest'),
        ("b_app.csv", 'title\n"' + large_field.replace('"', '""') + '"'),
    ]
    assert {"good", large_field} <= {
        row.title
        for row in parse_delivery_records(
            make_dataframe(spark, files, CSV_FILES_SCHEMA)
        ).collect()
    }


def test_missing_feed_raises_unless_missing_ok(spark, tmp_path):
    (tmp_path / "iphone_town.csv").write_text("")
    with pytest.raises(AnalysisException, match="iphone14_app.csv"):
        read_product_feeds(spark, str(tmp_path), "iphone", 14)
    feeds = read_product_feeds(spark, str(tmp_path), "iphone", 14, missing_ok=True)
    assert [feed_df.count() for feed_df in feeds.values()] == [0, 0, 0, 0]


def test_restore_writes_delivery_files_and_rejects_path_traversal(spark, tmp_path):
    target_dir = tmp_path / "watched"
    assert (
        restore_delivery_files(
            make_dataframe(spark, [("day/1/a.csv", "가\r\n")], CSV_FILES_SCHEMA),
            str(target_dir),
        )
        == 1
    )
    assert (target_dir / "day/1/a.csv").read_bytes() == "가\r\n".encode()
    with pytest.raises(PythonException, match="leads out"):
        restore_delivery_files(
            make_dataframe(spark, [("../a.csv", "")], CSV_FILES_SCHEMA), str(target_dir)
        )
