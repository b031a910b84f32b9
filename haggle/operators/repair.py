"""Lenient parsing for values that the strict rules reject or parse incorrectly.

The standard jobs skip these steps so that their results stay comparable over time. To opt in, repair
the raw rows before cleaning or re-extract offer attributes before running a report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle.functions.attributes import model_name
from haggle.functions.casts import date_precision, parse_feed_date
from haggle.functions.expressions import prevent_pushdown
from haggle.functions.hangul import compose_hangul
from haggle.functions.text import empty_to_null
from haggle.operators import cleaning
from haggle.schemas import FEED_COLUMNS, LISTING_KEY
from haggle.settings import CATALOG, NO_BATTERY, RULES, Catalog, CleaningRules

# Hangul for ten thousand, a common unit for prices.
_TEN_THOUSAND = "만"
_LOOSE_DATE_PATTERN = (
    r"^\s*(?:20)?([0-9]{2})[./-] ?([0-9]{1,2})[./-] ?([0-9]{1,2})\.?\s*\z"
)
_MIN_YEAR = 20

# Matches a storage size with a unit, or a standalone size that is not a count or a price in won.
_STORAGE_PATTERN = (
    r"(?i)(?=[0-9])(?:(?:64|128|256|512|1024)(?= ?(?:g|기가))|(?<![0-9])1(?= ?(?:tb|테라))"
    r"|(?<![0-9a-z,./])(?:64|128|256|512)(?![0-9a-z]|,[0-9]| ?[번회원만]))"
)
# Matches the last percentage from 50 to 100 after "battery" or "efficiency", excluding power banks and charge cycles.
_BATTERY_PATTERN = r"(?s)^.*(?<!보조)(?:[배베]터리|효율)(?:(?!사이클|충전|횟수)[^0-9\n]){0,12}(100|[5-9][0-9])(?![0-9]| ?[번회년])"


def _normalize_digits(text: Column | str) -> Column:
    return F.translate(text, "０１２３４５６７８９", "0123456789")


def _normalize_text(column: str) -> Column:
    """Normalize text to composed Hangul, ASCII digits and single ASCII spaces."""
    return F.regexp_replace(
        _normalize_digits(compose_hangul(F.col(column))), r"\h+", " "
    )


def repair_values(raw: DataFrame) -> DataFrame:
    """Convert prices like ``85만`` or ``850,000원``, dates like ``24-3-5`` and ``True`` or ``False`` to feed format.

    Unparseable values are left unchanged.
    """
    price = F.translate(_normalize_digits("price"), ",원 ", "")
    amount = F.regexp_extract(
        price, rf"^([0-9]+(?:\.[0-9]+)?(?:[eE][0-9])?){_TEN_THOUSAND}?\z", 1
    )
    price_won = empty_to_null(amount).try_cast("decimal(16, 4)") * F.when(
        price.endswith(_TEN_THOUSAND), 10_000
    ).otherwise(1)
    date_parts = [
        F.lpad(F.regexp_extract("upload_date", _LOOSE_DATE_PATTERN, group), 2, "0")
        for group in (1, 2, 3)
    ]
    # Skip year-last dates such as 03/05/24, which would parse to a year before any of these phones existed.
    year = F.regexp_extract("upload_date", _LOOSE_DATE_PATTERN, 1).try_cast("int")
    date = F.when(year >= _MIN_YEAR, F.format_string("20%s.%s.%s", *date_parts))
    status = F.lower("status")
    repairs = {
        "price": price_won.cast("bigint").cast("string"),
        "upload_date": F.when(date_precision(parse_feed_date(date)) != "unknown", date),
        "status": F.when(status == "true", "1").when(status == "false", "0"),
    }
    return raw.withColumns(
        {name: F.coalesce(repaired, name) for name, repaired in repairs.items()}
    )


def recover_rejected_rows(raw: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Repair and cast the rows that cleaning rejects only because of their price or date format."""
    rejected = cleaning.get_quarantined_rows(raw, rules).withColumnRenamed(
        "verdict", "dropped_as"
    )
    with_raw_values = rejected.withColumns(
        {"raw_price": F.col("price"), "raw_date": F.col("upload_date")}
    )
    recovered = cleaning.get_valid_rows(repair_values(with_raw_values), rules)
    return recovered.select(
        "source", *FEED_COLUMNS, "dropped_as", "raw_price", "raw_date"
    )


def reextract_attributes(offers: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Add ``likely_model``, ``likely_storage_gb`` and ``likely_battery`` using unit- and context-aware parsing.

    This avoids parsing "1년" (one year) as 1 TB or a cycle count as battery health, and matches Pro models
    despite repeated spaces.
    """
    normalized = offers.withColumns(
        {
            "tidy_title": _normalize_text("title"),
            "tidy_body": _normalize_text("context"),
        }
    )
    storage = empty_to_null(
        F.regexp_extract(
            F.concat_ws("\n", "tidy_title", "tidy_body"), _STORAGE_PATTERN, 0
        )
    ).cast("int")
    battery_health = empty_to_null(
        F.regexp_extract("tidy_body", _BATTERY_PATTERN, 1)
    ).cast("int")
    return normalized.select(
        *offers.columns,
        F.coalesce(model_name("tidy_title", catalog), "model").alias("likely_model"),
        F.when(storage == 1, 1024).otherwise(storage).alias("likely_storage_gb"),
        F.coalesce(
            F.when(F.col("grade") == "sealed", 100), battery_health, F.lit(NO_BATTERY)
        ).alias("likely_battery"),
    )


def find_attribute_corrections(
    offers: DataFrame, catalog: Catalog = CATALOG
) -> DataFrame:
    """Return the offers whose model, storage or battery health changes on re-extraction, with old and new values."""
    column_pairs = [
        (name, f"likely_{name}") for name in ("model", "storage_gb", "battery")
    ]
    is_unchanged = F.least(*[F.equal_null(*pair) for pair in column_pairs])
    attribute_columns = [name for pair in column_pairs for name in pair]
    compared = reextract_attributes(offers, catalog).withColumn(
        "changed", prevent_pushdown(~is_unchanged)
    )
    return compared.filter("changed").select(*LISTING_KEY, "price", *attribute_columns)
