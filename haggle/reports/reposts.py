"""Reports on repeated phones and sellers, matched across marketplaces, over time, by photo and by contact link."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haggle.functions.casts import is_exact_date
from haggle.functions.expressions import prevent_pushdown
from haggle.functions.text import extract_all_matches, fingerprint
from haggle.operators.cleaning import is_dealer_post
from haggle.scaling.components import connected_components
from haggle.scaling.joins import GroupSummary, apply_bloom_filter
from haggle.schemas import LISTING_KEY
from haggle.session import checkpoint_dataframe
from haggle.settings import (
    CONTACT_PATTERN,
    PLACEHOLDER_PHOTO,
    RULES,
    SOURCES,
    CleaningRules,
)


def cross_posted_listings(postings: DataFrame) -> DataFrame:
    """Return listings posted on multiple marketplaces, with their price range and earliest source."""
    sources = sorted(SOURCES)
    exact_date = F.when(is_exact_date("upload_date"), F.col("upload_date"))
    listings = postings.groupBy(*LISTING_KEY).agg(
        F.count("*").alias("postings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.bool_or(F.col("status").eqNullSafe(1)).alias("any_sold"),
        *[F.bool_or(F.col("source") == name).alias(f"on_{name}") for name in sources],
        *[
            F.min(F.when(F.col("source") == name, exact_date)).alias(f"first_on_{name}")
            for name in sources
        ],
    )
    source_names = F.concat_ws(
        ",", *[F.when(F.col(f"on_{name}"), name) for name in sources]
    )
    first_date = F.least(*[f"first_on_{name}" for name in sources])
    first_source = F.coalesce(
        *[F.when(F.col(f"first_on_{name}") == first_date, name) for name in sources]
    )
    with_sources = listings.withColumns(
        {"sources": source_names, "first_source": first_source}
    )
    cross_posted = with_sources.filter(F.col("sources").contains(","))
    return cross_posted.select(
        *LISTING_KEY,
        "sources",
        "postings",
        "min_price",
        "max_price",
        "any_sold",
        "first_source",
    )


def repost_episodes(postings: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionize each listing's posting days and return multi-day episodes with their first and last prices.

    A gap longer than ``max_gap_days`` starts a new episode.
    """
    dated_postings = postings.filter(is_exact_date("upload_date"))
    daily_prices = dated_postings.groupBy(
        *LISTING_KEY, F.col("upload_date").alias("day")
    ).agg(F.min("price").alias("price"))
    # Each listing now has at most one row per day, which bounds the window. Leading with the hash makes sorting cheap.
    partition_cols = ["listing_hash", *LISTING_KEY]
    listing_window = Window.partitionBy(*partition_cols).orderBy("day")
    episodes = (
        daily_prices.withColumn("listing_hash", F.xxhash64(*LISTING_KEY))
        .withColumn("gap", F.datediff("day", F.lag("day").over(listing_window)))
        .withColumn(
            "episode", F.count_if(F.col("gap") > max_gap_days).over(listing_window)
        )
    )
    return (
        episodes.groupBy(*partition_cols, "episode")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("posting_days"),
            F.min_by("price", "day").alias("first_price"),
            F.max_by("price", "day").alias("last_price"),
        )
        .filter(F.col("posting_days") >= 2)
        .drop("listing_hash", "episode")
    )


def repost_clusters(postings: DataFrame) -> DataFrame:
    """Cluster listings transitively connected by shared photos, labelling each cluster with its minimum photo URL.

    Photos are the graph's nodes, and each listing adds edges from its photos to its minimum photo URL. This
    avoids a self-join on listings, so even a photo shared by a third of them adds no extra edges.
    """
    fingerprinted = postings.withColumn("listing", fingerprint(*LISTING_KEY))
    with_photos = fingerprinted.filter(~F.col("img_url").contains(PLACEHOLDER_PHOTO))
    listing_photos = checkpoint_dataframe(with_photos.select("listing", "img_url"))
    listings = checkpoint_dataframe(
        listing_photos.groupBy("listing").agg(
            F.min("img_url").alias("node"), F.max("img_url").alias("last")
        )
    )
    multi_photo_listings = GroupSummary(
        listings.filter(F.col("node") != F.col("last")).drop("last"), ["listing"]
    )
    edges = multi_photo_listings.attach(listing_photos.distinct(), ["img_url"]).select(
        "img_url", "node"
    )

    labels = GroupSummary(connected_components(edges), ["node"])
    labelled = labels.attach(listings, ["listing"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = labelled.groupBy("component").agg(
        F.min("node").alias("cluster_photo"), F.count("*").alias("cluster_size")
    )
    members = GroupSummary(
        clusters.filter(F.col("cluster_size") >= 2), ["component"]
    ).attach(labelled, ["listing"])

    # Join the title and body back last, and only for clustered listings.
    listing_texts = (
        apply_bloom_filter(with_photos, members, ["listing"])
        .select("listing", *LISTING_KEY)
        .distinct()
    )
    return listing_texts.join(members, "listing").select(
        *LISTING_KEY, "cluster_photo", "cluster_size"
    )


def dealer_networks(raw_df: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Return networks of co-occurring contact links in which at least one post body contains a dealer keyword.

    ``hidden_bodies`` counts the network's post bodies that have no dealer keywords and therefore pass cleaning.
    """
    with_contacts = raw_df.select(
        "context",
        prevent_pushdown(extract_all_matches("context", CONTACT_PATTERN)).alias(
            "contacts"
        ),
    )
    bodies = with_contacts.filter(F.size("contacts") > 0).select(
        fingerprint("context"),
        "contacts",
        is_dealer_post("context", rules).alias("flagged"),
    )
    # Link every contact in a body to the first one, and count the body only on that first contact.
    mentions = bodies.distinct().select(
        "flagged",
        F.get("contacts", 0).alias("first"),
        F.explode(F.array_distinct("contacts")).alias("node"),
    )
    is_first_contact = F.col("node") == F.col("first")
    edges = checkpoint_dataframe(
        mentions.groupBy("node", "first").agg(
            F.count_if(is_first_contact & F.col("flagged")).alias("flagged_bodies"),
            F.count_if(is_first_contact & ~F.col("flagged")).alias("hidden_bodies"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("flagged_bodies", "hidden_bodies")
    ]
    labels = connected_components(edges.select("node", "first"))
    contacts = edges.groupBy("node").agg(*sum_exprs).join(labels, "node", "left")
    networks = contacts.groupBy(F.coalesce("component", "node").alias("component")).agg(
        F.min("node").alias("network"), F.count("*").alias("contacts"), *sum_exprs
    )
    return networks.filter(F.col("flagged_bodies") > 0).drop("component")
