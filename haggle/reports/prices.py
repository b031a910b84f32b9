"""Phone price reports. Each takes the offers table, and all medians and quartiles are exact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haggle.functions.attributes import parse_condition_tags, parse_tags, storage_tag
from haggle.functions.expressions import explode_named_values
from haggle.operators.enrichment import location_or_default
from haggle.reports.selection import filter_known_day, filter_known_month
from haggle.scaling.joins import join_on
from haggle.scaling.quantiles import (
    median,
    build_price_histogram,
    weighted_quantile,
    total_price,
    compute_trailing_medians,
)
from haggle.session import checkpoint_dataframe
from haggle.settings import CONDITION_TAGS, NO_BATTERY, SOURCES

ALL = "all"
BATTERY_BANDS = ((50, 79), (80, 84), (85, 89), (90, 94), (95, 100))


def _count_offers() -> Column:
    return F.sum("weight").alias("offers")


def period_price_stats(offers: DataFrame) -> DataFrame:
    """Aggregate prices per model by day, month and year. Offers count only at grains their date precision supports."""
    offer_date = F.col("offer_date")
    precision = F.col("date_precision")
    period_starts = {
        "day": F.when(precision == "day", offer_date),
        "month": F.when(precision.isin("day", "month"), F.trunc(offer_date, "month")),
        "year": F.trunc(offer_date, "year"),
    }
    histogram = build_price_histogram(
        offers, "model", "offer_date", "date_precision", sold=F.col("status") == 1
    )
    periods = histogram.select(
        "*", explode_named_values(period_starts).alias("grain", "period_start")
    )
    return (
        periods.filter(F.isnotnull("period_start"))
        .groupBy("grain", "period_start", "model")
        .agg(
            _count_offers(),
            F.sum("sold").alias("sold"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            (total_price() / F.sum("weight")).alias("mean_price"),
            median().alias("median_price"),
        )
    )


def price_guide(offers: DataFrame) -> DataFrame:
    """Compute price quartiles and the median sold price by model, storage and grade. Subtotals are labeled ``all``."""
    dimensions = ["model", "storage", "grade"]
    storage = F.coalesce(storage_tag("storage_gb"), F.lit("unknown")).alias("storage")
    histogram = build_price_histogram(
        offers, "model", storage, "grade", sold=F.col("status") == 1
    )
    guide = histogram.rollup(*dimensions).agg(
        _count_offers(),
        weighted_quantile([0.25, 0.5, 0.75]).alias("quartiles"),
        median(weight="sold").alias("sold_p50"),
    )
    quartiles = [
        F.get("quartiles", index).alias(name)
        for index, name in enumerate(("p25", "p50", "p75"))
    ]
    return guide.select(*dimensions, "offers", *quartiles, "sold_p50").fillna(
        ALL, dimensions
    )


def tag_price_effects(offers: DataFrame) -> DataFrame:
    """Compute each model's mean normalized price with and without each condition tag.

    Each price is divided by the median of offers with the same model, storage and month.
    """
    group_keys = ["model", "storage_gb", "month_start"]
    histogram = checkpoint_dataframe(
        build_price_histogram(filter_known_month(offers), *group_keys, "feature_list")
    )
    price_counts = histogram.groupBy(*group_keys, "price").agg(
        F.sum("weight").alias("weight")
    )
    medians = price_counts.groupBy(*group_keys).agg(median().alias("median"))
    price_totals = histogram.groupBy(*group_keys, "feature_list").agg(
        F.sum("weight").alias("weight"), total_price().alias("asked")
    )
    tag_sets = (
        join_on(price_totals, medians, group_keys)
        .groupBy("model", "feature_list")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.col("asked") / F.col("median")).alias("ratios"),
        )
    )
    has_tag = F.array_contains(parse_condition_tags("feature_list"), F.col("tag"))

    def mean_ratio(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("ratios"))) / F.sum(
            F.when(condition, F.col("weight"))
        )

    return (
        tag_sets.withColumn("tag", F.explode(F.lit(list(CONDITION_TAGS))))
        .groupBy("model", "tag")
        .agg(
            F.sum(F.when(has_tag, F.col("weight"))).alias("offers"),
            mean_ratio(has_tag).alias("ratio_with"),
            mean_ratio(~has_tag).alias("ratio_without"),
        )
        .filter(F.isnotnull("offers"))
    )


def battery_price_bands(offers: DataFrame) -> DataFrame:
    """Compute the offer share and median price per model and battery health band, excluding sealed phones."""
    battery = F.col("battery")
    labels = [f"{low}-{high}" for low, high in BATTERY_BANDS]
    band = F.when(battery == NO_BATTERY, "unknown")
    for label, bounds in zip(labels, BATTERY_BANDS):
        band = band.when(battery.between(*bounds), label)
    unsealed_offers = offers.filter(F.col("grade") != "sealed")
    histogram = build_price_histogram(
        unsealed_offers, "model", band.otherwise("implausible").alias("band")
    )
    band_stats = histogram.groupBy("model", "band").agg(
        _count_offers(), median().alias("median_price")
    )
    model_window = Window.partitionBy("model")
    top_band_median = F.max(
        F.when(F.col("band") == labels[-1], F.col("median_price"))
    ).over(model_window)
    return band_stats.select(
        "model",
        "band",
        "offers",
        (F.col("offers") / F.sum("offers").over(model_window)).alias("share"),
        "median_price",
        (F.col("median_price") / top_band_median).alias("price_vs_best"),
    )


def regional_prices(offers: DataFrame) -> DataFrame:
    """Compute each region's price level relative to the overall medians for the same models and storage sizes.

    The region is the first word of the location, with no spelling normalization.
    """
    product_keys = ["model", "storage_gb"]
    region = location_or_default(F.regexp_extract("location", r"\S+", 0)).alias(
        "region"
    )
    histogram = build_price_histogram(offers, region, *product_keys)
    # One row per catalog model and storage size, so this is always small enough to broadcast.
    expected_prices = histogram.groupBy(*product_keys).agg(median().alias("expected"))
    model_totals = (
        join_on(histogram, F.broadcast(expected_prices), product_keys)
        .groupBy("region", "model")
        .agg(
            _count_offers(),
            F.sum(F.col("price") * F.col("weight")).alias("asked"),
            F.sum(F.col("expected") * F.col("weight")).alias("expected"),
        )
    )
    return model_totals.groupBy("region").agg(
        F.sum("offers").alias("offers"),
        (F.sum("asked") / F.sum("expected")).alias("price_level"),
        F.min_by("model", F.struct(-F.col("offers"), "model")).alias("top_model"),
    )


def marketplace_price_gaps(offers: DataFrame) -> DataFrame:
    """Pivot median prices by marketplace for each model and storage size, with the cheapest source and the spread."""
    histogram = build_price_histogram(
        offers.filter(F.isnotnull("storage_gb")), "model", "storage_gb", "source"
    )
    medians = histogram.groupBy("model", "storage_gb", "source").agg(
        _count_offers(), median().alias("median")
    )
    return medians.groupBy("model", "storage_gb").agg(
        F.sum("offers").alias("offers"),
        *[
            F.max(F.when(F.col("source") == name, F.col("median"))).alias(
                f"{name}_median"
            )
            for name in SOURCES
        ],
        F.min_by("source", F.struct("median", "source")).alias("cheapest_source"),
        (F.max("median") / F.min("median")).alias("spread"),
    )


def moving_price_trend(offers: DataFrame) -> DataFrame:
    """Compute the rolling 7-day mean and 28-day median price for every day from a model's first offer to its last."""
    histogram = build_price_histogram(filter_known_day(offers), "model", "offer_date")
    daily_totals = histogram.groupBy("model", "offer_date").agg(
        _count_offers(), total_price().alias("asked")
    )
    day_range = F.sequence(
        F.min(F.unix_date("offer_date")), F.max(F.unix_date("offer_date"))
    )
    model_days = (
        daily_totals.groupBy("model")
        .agg(day_range.alias("days"))
        .select("model", F.explode("days").alias("day"))
    )
    date_spine = model_days.withColumn("offer_date", F.date_from_unix_date("day"))
    for metrics in (
        daily_totals,
        compute_trailing_medians(histogram, ["model"], "offer_date", range(28)),
    ):
        date_spine = join_on(date_spine, metrics, ["model", "offer_date"], "left")
    window_7d = Window.partitionBy("model").orderBy("day").rangeBetween(-6, 0)
    return date_spine.select(
        "model",
        F.col("offer_date").alias("trend_date"),
        F.zeroifnull(F.sum("offers").over(window_7d)).alias("offers_7d"),
        (F.sum("asked").over(window_7d) / F.sum("offers").over(window_7d)).alias(
            "mean_7d"
        ),
        F.zeroifnull("weight").alias("offers_28d"),
        F.col("median").alias("median_28d"),
    )


def price_index(offers: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres index (base 100) per model, controlling for the mix of storage sizes and grades.

    Each month is linked to the model's previous month with offers, using the storage and grade strata present in both.
    """
    stratum_keys = ["model", "storage_gb", "grade"]
    aggregations = [F.count("*").alias("n"), F.avg("price").alias("mean")]
    stratum_stats = (
        filter_known_month(offers)
        .groupBy(*stratum_keys, "month_start")
        .agg(*aggregations)
    )
    month_window = Window.partitionBy("model").orderBy("month_start")
    ranked_stats = stratum_stats.withColumn("month", F.dense_rank().over(month_window))
    previous_stats = F.lag(F.struct("month", "n", "mean")).over(
        Window.partitionBy(*stratum_keys).orderBy("month")
    )
    stats_with_previous = ranked_stats.withColumn(
        "before", F.when(previous_stats["month"] == F.col("month") - 1, previous_stats)
    )
    link_ratio = F.sum(F.col("before.n") * F.col("mean")) / F.sum(
        F.col("before.n") * F.col("before.mean")
    )
    monthly_links = stats_with_previous.groupBy("model", "month_start").agg(
        F.count("before").alias("matched_cells"),
        F.coalesce(link_ratio, F.lit(1.0)).alias("link"),
    )
    return monthly_links.withColumn(
        "index_value", 100 * F.product("link").over(month_window)
    )


def sell_through(offers: DataFrame) -> DataFrame:
    """Compute the sell-through rate per model and price quintile, ranking prices within model, storage and month."""
    group_keys = ["model", "storage_gb", "month_start"]
    known_status_offers = filter_known_month(offers).filter(F.col("status").isin(0, 1))
    histogram = build_price_histogram(
        known_status_offers, *group_keys, sold=F.col("status") == 1
    )
    group_window = Window.partitionBy(*group_keys)
    cheaper_count = F.sum("weight").over(group_window.orderBy("price")) - F.col(
        "weight"
    )
    ranked = histogram.withColumns(
        {"cheaper": cheaper_count, "peers": F.sum("weight").over(group_window)}
    )
    quintile = F.expr("CAST(1 + 5 * cheaper DIV peers AS INT)").alias("price_fifth")
    quintile_counts = ranked.groupBy("model", quintile).agg(
        _count_offers(), F.sum("sold").alias("sold")
    )
    return quintile_counts.withColumn("sold_share", F.col("sold") / F.col("offers"))


def frequent_tag_sets(offers: DataFrame, one_in: int = 200) -> DataFrame:
    """Find itemsets of two or more items (model and tags) with support >= ``1 / one_in``, and their mean prices.

    The vocabulary bounds the number and size of distinct baskets, so offers are pre-aggregated by basket
    and only the distinct baskets are exploded into subsets.
    """
    baskets = offers.groupBy("model", "feature_list").agg(
        F.count("*").alias("weight"), F.sum("price").alias("asked")
    )
    items = F.sort_array(F.array_append(parse_tags("feature_list"), F.col("model")))
    subsets = F.aggregate(
        items,
        F.array(F.array()).cast("array<array<string>>"),
        lambda acc, item: F.concat(
            acc, F.transform(acc, lambda subset: F.array_append(subset, item))
        ),
    )
    itemsets = baskets.select(F.explode(subsets).alias("subset"), "weight", "asked")
    itemset_totals = checkpoint_dataframe(
        itemsets.groupBy("subset").agg(_count_offers(), F.sum("asked").alias("asked"))
    )
    # Every offer contains the empty itemset, so the maximum count is the total number of offers.
    total_offers = itemset_totals.agg(F.max("offers")).first()[0] or 0
    return itemset_totals.filter(
        (F.size("subset") >= 2) & (F.col("offers") * one_in >= total_offers)
    ).select(
        F.array_join("subset", ",").alias("items"),
        F.size("subset").alias("item_count"),
        "offers",
        (F.col("offers") / total_offers).alias("support"),
        (F.col("asked") / F.col("offers")).alias("mean_price"),
    )
