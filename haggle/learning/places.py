"""Normalize free-text locations to a canonical city, district and quarter.

No external reference data is needed: the gazetteer is built from the fully spelled-out locations in the input. Each
entry is expanded into its abbreviated and partial aliases, and locations are matched to these with an equi-join.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle.functions.hangul import compose_hangul
from haggle.functions.text import empty_to_null
from haggle.session import checkpoint_dataframe

ADMIN_LEVELS = ("city", "district", "quarter")
# Name suffixes for each administrative level: city or province, district or county, and quarter or village.
_ADMIN_SUFFIXES = ("(?:특별자치|특별|광역)?[시도]", "[구군시]", "[동읍면가리]")
_NAME_PATTERN = r"\S{1,12}?"


def _parse_admin_levels(location_col: str, separator: str) -> list[Column]:
    """Parse city, district and quarter from a location that lists them in that order, each with its suffix."""
    city, district, quarter = _ADMIN_SUFFIXES
    pattern = rf"^(\S{_NAME_PATTERN}{city})(?:{separator}({_NAME_PATTERN}{district})(?:{separator}({_NAME_PATTERN}{quarter}))?)?\z"
    return [
        empty_to_null(F.regexp_extract(location_col, pattern, group))
        for group in (1, 2, 3)
    ]


def _strip_suffix(suffix: str, name_col: str) -> Column:
    """Strip the suffix from a name, provided at least two syllables remain."""
    return F.regexp_replace(name_col, rf"(?<=..){suffix}\z", "")


def _build_aliases(gazetteer_df: DataFrame) -> DataFrame:
    """Generate every alias of each place, without spaces: each level is in full, without its suffix, or omitted.

    An alias resolves only as far as the most specific level it includes.
    """
    stems = {
        f"{level}_stem": _strip_suffix(suffix, level)
        for level, suffix in zip(ADMIN_LEVELS, _ADMIN_SUFFIXES)
    }
    aliases = []
    for forms in product(*[(level, f"{level}_stem", None) for level in ADMIN_LEVELS]):
        forms_by_depth = {depth: form for depth, form in enumerate(forms) if form}
        if forms_by_depth:
            aliases.append(
                F.struct(
                    F.concat(*forms_by_depth.values()).alias("alias"),
                    F.lit(max(forms_by_depth)).alias("depth"),
                )
            )
    expanded_df = gazetteer_df.withColumns(stems).select(
        *ADMIN_LEVELS, "rows", F.inline(F.array_distinct(F.array(*aliases)))
    )
    place_cols = [
        F.when(F.col("depth") >= depth, F.col(level)).alias(level)
        for depth, level in enumerate(ADMIN_LEVELS)
    ]
    return (
        expanded_df.filter(F.isnotnull("alias"))
        .groupBy("alias", *place_cols)
        .agg(F.sum("rows").alias("rows"))
    )


def canonical_locations(locations_df: DataFrame) -> DataFrame:
    """Return the row count, canonical place and match confidence for each distinct ``location``.

    ``match`` is ``unique`` if one known place matches, or ``likeliest`` if several do (e.g. a quarter on its own);
    the most frequent is then chosen and ``confidence`` is its share of rows. Unmatched locations are ``parsed`` by
    suffix where possible, and ``unknown`` otherwise. Levels below the most specific one given are null.
    """
    normalized = F.trim(
        F.regexp_replace(compose_hangul(F.col("location")), r"(?U)[\s,]+", " ")
    )
    counts_df = (
        locations_df.filter(F.isnotnull("location"))
        .groupBy("location")
        .agg(F.count("*").alias("rows"))
    )
    normalized_df = checkpoint_dataframe(
        counts_df.withColumn("spaced", normalized).withColumn(
            "alias", F.translate("spaced", " ", "")
        )
    )

    gazetteer_df = normalized_df.withColumns(
        dict(zip(ADMIN_LEVELS, _parse_admin_levels("spaced", " ")))
    ).filter(F.isnotnull("city"))
    alias_lookup_df = (
        _build_aliases(gazetteer_df)
        .groupBy("alias")
        .agg(
            F.min_by(
                F.struct(*ADMIN_LEVELS), F.struct(-F.col("rows"), *ADMIN_LEVELS)
            ).alias("place"),
            (F.max("rows") / F.sum("rows")).alias("confidence"),
        )
    )
    parsed_place = F.struct(
        *[
            value.alias(level)
            for level, value in zip(ADMIN_LEVELS, _parse_admin_levels("alias", ""))
        ]
    )
    resolved_df = normalized_df.join(alias_lookup_df, "alias", "left").withColumn(
        "place", F.coalesce("place", parsed_place)
    )
    match_type = (
        F.when(F.col("confidence") == 1, "unique")
        .when(F.col("confidence") < 1, "likeliest")
        .when(F.isnotnull("place.city"), "parsed")
        .otherwise("unknown")
    )
    return resolved_df.select(
        "location",
        F.col("rows").alias("postings"),
        "place.*",
        match_type.alias("match"),
        "confidence",
    )
