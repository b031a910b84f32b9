"""Schemas and key columns of the input tables."""

# Columns of a marketplace's CSV feed. One marketplace adds ``condition``.
FEED_COLUMNS = (
    "title",
    "context",
    "price",
    "upload_date",
    "location",
    "status",
    "img_url",
)

# A listing is identified by its exact title and body, across marketplaces and reposts.
LISTING_KEY = ("title", "context")

# Deduplication key for page tables: rows with the same key are copies of a single fetch.
FETCH_KEY = ("url", "fetched_at")

# Fields extracted from a product page.
POST_FIELDS = (
    "title",
    "content",
    "price",
    "upload_date",
    "location",
    "status",
    "img_url",
)

_FEED_SCHEMA = ", ".join(f"{name} STRING" for name in FEED_COLUMNS)
_PAGES_SCHEMA = "url STRING, html STRING, fetched_at TIMESTAMP_NTZ"

TABLE_SCHEMAS = {
    "search_terms": "keyword STRING, query STRING",
    "search_pages": _PAGES_SCHEMA,
    "product_pages": _PAGES_SCHEMA,
    "url_queue": "id BIGINT, num BIGINT, site_name STRING, keyword STRING",
    "posts": (
        "id BIGINT, title STRING, content STRING, price INT, upload_date TIMESTAMP_NTZ, "
        "location STRING, status INT, img_url STRING"
    ),
    "feed_app": f"{_FEED_SCHEMA}, condition STRING, file_name STRING",
    "feed_cafe": f"{_FEED_SCHEMA}, file_name STRING",
    "feed_site": f"{_FEED_SCHEMA}, file_name STRING",
    "feed_town": f"{_FEED_SCHEMA}, file_name STRING",
    "feed_files": "file_path STRING, arrived_at TIMESTAMP_NTZ, csv_text STRING",
}
