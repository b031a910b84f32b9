"""Build and parse the crawled site's URLs, and parse its page text into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haggle.functions.casts import (
    try_cast_digits,
    format_dotted_date,
    parse_date_strict,
)
from haggle.settings import SITE, Site


def encode_path_segment(text: Column | str) -> Column:
    """Percent-encode everything except ASCII letters, digits and ``-._~``."""
    encoded = F.url_encode(text)
    # ``url_encode`` uses form encoding, which differs from path encoding for three characters.
    for form_encoded, path_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(path_encoded))
    return encoded


def product_url(listing_number: Column | str, site: Site = SITE) -> Column:
    """Build the URL of a listing's product page."""
    return F.concat(F.lit(site.product_prefix), listing_number)


def extract_listing_number_from_link(href: Column | str, site: Site = SITE) -> Column:
    """Extract the listing number from a search result link. The path prefix is skipped by length, not validated."""
    return try_cast_digits(F.substr(href, F.lit(len(site.product_path) + 1)), "bigint")


def extract_listing_number_from_url(url: Column, site: Site = SITE) -> Column:
    """Extract the number whose ``product_url`` exactly matches this URL, so it can replace the URL as a join key."""
    suffix = F.substr(url, F.lit(len(site.product_prefix) + 1))
    is_canonical = url.startswith(site.product_prefix) & suffix.rlike(
        r"^(?:0|-?[1-9][0-9]*)\z"
    )
    return F.when(is_canonical, suffix.try_cast("bigint"))


def split_header_lines(header: Column | str) -> tuple[Column, Column, Column]:
    """Split a product page header into its title, price line and meta line. Missing lines are null."""
    lines = F.split(header, "\n")
    return F.get(lines, 0), F.get(lines, 1), F.get(lines, 2)


def split_body_and_location(
    article: Column | str, site: Site = SITE
) -> tuple[Column, Column]:
    """Split the article on the trade area heading and return the first two parts (body and location), untrimmed."""
    parts = F.split(article, rf"\Q{site.location_marker}\E")
    return F.get(parts, 0), F.get(parts, 1)


def parse_price_won(price_line: Column | str) -> Column:
    """Parse a price such as ``1,250,000원`` as an integer. Return null for prices written in words."""
    return try_cast_digits(F.trim(F.translate(price_line, "원,", "")), "int")


def sold_status(badge: Column, site: Site = SITE) -> Column:
    """Return 1 if the image badge exactly matches the sold badge, otherwise 0."""
    return badge.eqNullSafe(site.sold_badge).cast("int")


def extract_age_text(meta_line: Column | str) -> Column:
    """Extract the age from a meta line such as ``3일 전 · 조회 12``.

    If the dot separator is missing, the line is returned without its last two characters.
    """
    separator_pos = F.instr(meta_line, "·")
    return F.left(
        meta_line,
        F.when(separator_pos > 0, separator_pos).otherwise(F.length(meta_line)) - 2,
    )


def _is_days_ago(age: Column) -> Column:
    return age.contains("전") & age.contains("일")


def _parse_days_ago(age: Column) -> Column:
    return F.when(
        age.rlike("^[0-9]{1,4}일"), F.substring_index(age, "일", 1).try_cast("int")
    )


def is_unparseable_age(age: Column) -> Column:
    """Return whether an age matches "days ago" but has no parseable day count, as in ``일주일 전``."""
    return _is_days_ago(age) & _parse_days_ago(age).isNull()


def parse_posted_at(age: Column, fetched_at: Column) -> Column:
    """Derive the posting timestamp from a listing's age.

    "N days ago" is subtracted from ``fetched_at``, and any other relative age resolves to ``fetched_at``.
    Everything else is parsed as an absolute date.
    """
    return (
        F.when(_is_days_ago(age), fetched_at - F.make_dt_interval(_parse_days_ago(age)))
        .when(age.contains("전"), fetched_at)
        .otherwise(parse_date_strict(age, ".-").cast("timestamp_ntz"))
    )


def format_age_as_feed_date(age: Column, fetched_at: Column) -> Column:
    """Format an age as a feed date. Ages in weeks, months or years use ``00`` for the unknown date parts."""
    count = F.regexp_extract(age, "^[0-9]+", 0).try_cast("int")
    fetch_date = fetched_at.cast("date")

    def has_unit(unit: str) -> Column:
        return age.rlike(rf"^[0-9]{{1,2}}{unit} 전\z")

    def format_partial_date(date: Column, suffix: str) -> Column:
        return F.concat(
            F.left(format_dotted_date(date), F.lit(len("yyyy.MM.dd") - len(suffix))),
            F.lit(suffix),
        )

    return (
        F.when(
            has_unit("주"),
            format_partial_date(F.date_sub(fetch_date, count * 7), ".00"),
        )
        .when(
            has_unit("달"), format_partial_date(F.add_months(fetch_date, -count), ".00")
        )
        .when(
            has_unit("년"),
            format_partial_date(F.add_months(fetch_date, -12 * count), ".00.00"),
        )
        .otherwise(format_dotted_date(parse_posted_at(age, fetched_at)))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two wall-clock timestamps, independent of the session time zone."""
    return (end - start).cast("bigint")
