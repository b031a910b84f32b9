"""Filters that select offers with enough data for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haggle.settings import PLAUSIBLE_BATTERY_RANGE


def filter_known_day(offers: DataFrame) -> DataFrame:
    """Return offers whose date has day precision."""
    return offers.filter(F.col("date_precision") == "day")


def filter_known_month(offers: DataFrame) -> DataFrame:
    """Return offers whose date has day or month precision, adding the first of the month as ``month_start``."""
    dated_offers = offers.filter(F.col("date_precision").isin("day", "month"))
    return dated_offers.withColumn("month_start", F.trunc("offer_date", "month"))


def filter_known_hardware(offers: DataFrame) -> DataFrame:
    """Return offers with a non-null storage size and a plausible battery health."""
    return offers.filter(
        F.isnotnull("storage_gb") & F.col("battery").between(*PLAUSIBLE_BATTERY_RANGE)
    )
