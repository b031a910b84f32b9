"""Lifecycle reports for crawled listings. Each takes valid snapshots, which may be unordered or duplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haggle.functions.attributes import model_name
from haggle.functions.page_text import seconds_between
from haggle.operators.cleaning import is_plausible_price
from haggle.scaling.ranking import last_per_key
from haggle.scaling.sequences import SlicedSequences
from haggle.session import checkpoint_dataframe
from haggle.settings import CATALOG, RULES, Catalog, CleaningRules

OBSERVATION_COLUMNS = ("num", "fetched_at", "price", "status")
_SECONDS_PER_DAY = 24 * 60 * 60


def listing_history(snapshots: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 price and status history, with contiguous, non-overlapping validity periods."""
    is_unchanged = (F.col("price") == F.col("previous.price")) & (
        F.col("status") == F.col("previous.status")
    )
    is_version_start = ~F.coalesce(is_unchanged, F.lit(False))
    versioned_snapshots = (
        SlicedSequences.of(
            snapshots.select(*OBSERVATION_COLUMNS).distinct(), "num", ["fetched_at"]
        )
        .max_before("previous", F.struct("fetched_at", "price", "status"))
        .count_so_far("own_version", is_version_start)
        .rows
    )
    # Also assign each version's first snapshot to the previous version, where it provides valid_to.
    snapshot_version = F.col("own_version").cast("int")
    versions = F.when(
        is_version_start & (snapshot_version > 1),
        F.array(snapshot_version - 1, snapshot_version),
    ).otherwise(F.array(snapshot_version))
    is_in_version = F.col("version") == snapshot_version
    return (
        versioned_snapshots.withColumn("version", F.explode(versions))
        .groupBy("num", "version")
        .agg(
            F.min(F.when(is_in_version, F.col("price"))).alias("price"),
            F.min(F.when(is_in_version, F.col("status"))).alias("status"),
            F.min("fetched_at").alias("valid_from"),
            F.min(F.when(~is_in_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_in_version).alias("fetches"),
        )
    )


def _get_in_stock_model(rules: CleaningRules, catalog: Catalog) -> Column:
    """Return the model if the snapshot is unsold and has a plausible price, otherwise null."""
    return F.when(
        (F.col("status") == 0) & is_plausible_price("price", rules),
        model_name("title", catalog),
    )


def daily_stock(
    snapshots: DataFrame,
    days_valid: int = 14,
    rules: CleaningRules = RULES,
    catalog: Catalog = CATALOG,
) -> DataFrame:
    """Compute end-of-day inventory counts and minimum and mean prices per model.

    Each snapshot is forward-filled until the listing's next snapshot, for at most ``days_valid`` days.
    """
    states = snapshots.select(
        "num",
        F.unix_date(F.to_date("fetched_at")).alias("day"),
        "fetched_at",
        "price",
        _get_in_stock_model(rules, catalog).alias("model"),
    )
    end_of_day_states = checkpoint_dataframe(
        last_per_key(states, ["num", "day"], F.col("fetched_at"))
    )
    last_day = end_of_day_states.agg(F.max("day")).first()[0]
    # Each listing now has at most one row per day, regardless of how often it was fetched.
    next_snapshot_day = F.lead("day").over(Window.partitionBy("num").orderBy("day"))
    intervals = end_of_day_states.withColumn(
        "until",
        F.least(
            next_snapshot_day - 1, F.col("day") + (days_valid - 1), F.lit(last_day)
        ),
    )
    in_stock = intervals.filter(F.isnotnull("model")).withColumn(
        "stock_day", F.explode(F.sequence("day", "until"))
    )
    return in_stock.groupBy(
        F.date_from_unix_date("stock_day").alias("stock_date"), "model"
    ).agg(
        F.count("*").alias("listings"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("mean_price"),
    )


def time_to_sale(
    snapshots: DataFrame, rules: CleaningRules = RULES, catalog: Catalog = CATALOG
) -> DataFrame:
    """Compute the Kaplan-Meier curve per model: the share of listings still unsold by days since first fetch.

    A listing that was never observed as sold is censored at its last fetch.
    """
    lifecycles = snapshots.groupBy("num").agg(
        F.min_by(F.struct("title", "price", "status"), "fetched_at").alias("first"),
        F.min("fetched_at").alias("started_at"),
        F.min(F.when(F.col("status") == 1, F.col("fetched_at"))).alias("sold_at"),
        F.max("fetched_at").alias("last_seen"),
    )
    duration_seconds = seconds_between(
        F.col("started_at"), F.coalesce("sold_at", "last_seen")
    )
    listing_durations = lifecycles.select("*", "first.*").select(
        _get_in_stock_model(rules, catalog).alias("model"),
        F.floor(duration_seconds / _SECONDS_PER_DAY).cast("int").alias("days"),
        "sold_at",
    )
    event_counts = (
        listing_durations.filter(F.isnotnull("model"))
        .groupBy("model", "days")
        .agg(
            F.count("sold_at").alias("sold"),
            F.count_if(F.isnull("sold_at")).alias("censored"),
        )
    )
    model_window = Window.partitionBy("model")
    at_risk = F.sum(F.col("sold") + F.col("censored")).over(
        model_window.orderBy(F.desc("days"))
    )
    risk_table = event_counts.select(
        "model", "days", at_risk.alias("at_risk"), "sold", "censored"
    )
    return risk_table.withColumn(
        "unsold_share",
        F.product(1 - F.col("sold") / F.col("at_risk")).over(
            model_window.orderBy("days")
        ),
    )
