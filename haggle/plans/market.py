"""Job that refreshes all market reports in a single pass over the feeds."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from haggle.plans.attributes import publish_offers
from haggle.reports import prices, valuation
from haggle.settings import CATALOG, RULES, Catalog, CleaningRules
from haggle.sources.store import VersionedTable

log = logging.getLogger(__name__)

MARKET_REPORTS = (
    prices.price_guide,
    prices.period_price_stats,
    prices.moving_price_trend,
    prices.price_index,
    prices.tag_price_effects,
    prices.battery_price_bands,
    prices.regional_prices,
    prices.marketplace_price_gaps,
    prices.sell_through,
    prices.frequent_tag_sets,
    valuation.price_outliers,
    valuation.comparable_sales,
    valuation.bargain_offers,
)


def publish_market_reports(
    raw: DataFrame,
    path: str,
    reports: Sequence[Callable[[DataFrame], DataFrame]] = MARKET_REPORTS,
    rules: CleaningRules = RULES,
    catalog: Catalog = CATALOG,
) -> list[VersionedTable]:
    """Overwrite the ``offers`` table and one table per report, named after its function, under ``path``.

    Cleaning and attribute extraction run once; each report reads only the offer columns it needs.
    """
    offers = publish_offers(raw, f"{path}/offers", rules, catalog)
    tables = [
        VersionedTable(raw.sparkSession, f"{path}/{report.__name__}")
        for report in reports
    ]
    for report, table in zip(reports, tables):
        table.replace(report(offers))
        log.info("Published %s", table.path)
    return tables
