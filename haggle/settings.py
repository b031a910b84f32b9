"""Business rule configuration: the crawled site, cleaning thresholds, product catalog and keywords.

Patterns are written in Java's regular expression dialect, which is what Spark evaluates.
"""

from __future__ import annotations

from dataclasses import dataclass

# The marketplaces that deliver CSV feeds.
SOURCES = ("app", "cafe", "site", "town")


@dataclass(frozen=True)
class Site:
    """Configuration for the crawled marketplace: URLs, search price bands, pagination and HTML markers."""

    name: str = "MarketSite"
    address: str = "https://market.example"
    product_path: str = "/product/"
    # Format arguments: URL-encoded query, page number, minimum price and maximum price.
    search_path: str = (
        "/search/%s?page=%d&saleYn=SALE_Y&sort=RECENT_SORT&minPrice=%d&maxPrice=%d&productFilterType=APP"
    )
    bands: int = 6
    band_width: int = 500_000
    pages_per_band: int = 125

    results_class: str = "w-full text"
    grid_class: str = "grid"
    gallery_class: str = "col-span-1"
    badge_class: str = "absolute"
    sold_badge: str = "판매완료"
    location_marker: str = "거래희망지역"
    deletion_notice: str = "지워졌거나 없는 글입니다"

    @property
    def product_prefix(self) -> str:
        """The product page URL prefix that precedes the listing number."""
        return self.address + self.product_path


@dataclass(frozen=True)
class CleaningRules:
    """Rules that keep private sellers' phones and filter out dealer posts, accessories and placeholder prices."""

    # Korean for "dealer", "buying", "lowest price" and "highest price".
    dealer_words: tuple[str, ...] = ("업체", "매입", "최저가", "최고가")
    min_price: int = 200_000
    max_price: int = 3_000_000


@dataclass(frozen=True)
class Family:
    """A product family with ``(model, title pattern)`` rules, matched in order and case-insensitively."""

    name: str
    rules: tuple[tuple[str, str], ...]

    def renumbered(self, old: str, new: str) -> Family:
        """Derive another generation by replacing ``old`` with ``new`` in the name, models and patterns."""
        rules = tuple(
            (model.replace(old, new), pattern.replace(old, new))
            for model, pattern in self.rules
        )
        return Family(self.name.replace(old, new), rules)


@dataclass(frozen=True)
class Catalog:
    """The known product families. If a title matches several, the first in the catalog determines the model."""

    families: tuple[Family, ...]

    @property
    def names(self) -> list[str]:
        """The family names, in catalog order."""
        return [family.name for family in self.families]

    @property
    def models(self) -> list[str]:
        """The distinct models of all families, in catalog order."""
        return list(
            dict.fromkeys(
                model for family in self.families for model, _ in family.rules
            )
        )

    def only(self, name: str) -> Catalog:
        """Return a catalog containing only the named family. Raise ``ValueError`` if the name is unknown."""
        if name not in self.names:
            raise ValueError(
                f"Unknown product family {name!r}; the catalog has {self.names}"
            )
        return Catalog((self.families[self.names.index(name)],))

    def with_family(self, family: Family) -> Catalog:
        """Return a catalog with ``family`` appended, or replacing the existing family of the same name."""
        families_by_name = {existing.name: existing for existing in self.families} | {
            family.name: family
        }
        return Catalog(tuple(families_by_name.values()))


# Title patterns for each model, in Latin and Hangul spelling.
IPHONE_14 = Family(
    "iPhone14",
    (
        ("iPhone14", r"(?:iPhone|아이폰)\s?14(?!\s?(?:Pro|Plus|프로|플러스))"),
        ("iPhone14Plus", r"(?:iPhone|아이폰)\s?14\s?(?:Plus|플러스)"),
        ("iPhone14Pro", r"(?:iPhone|아이폰)\s?14\s?(?:Pro|프로)(?!\s?(?:Max|맥스))"),
        ("iPhone14ProMax", r"(?:iPhone|아이폰)\s?14\s?(?:Pro|프로)\s?(?:Max|맥스)"),
    ),
)
IPHONE_13 = Family(
    "iPhone13",
    (
        ("iPhone13Mini", r"(?:iPhone|아이폰)\s?13\s?(?:Mini|미니)"),
        (
            "iPhone13",
            r"(?:iPhone|아이폰)\s?13(?!\s?(?:Mini|미니|Pro|Plus|프로|플러스))",
        ),
        ("iPhone13Pro", r"(?:iPhone|아이폰)\s?13\s?(?:Pro|프로)(?!\s?(?:Max|맥스))"),
        ("iPhone13ProMax", r"(?:iPhone|아이폰)\s?13\s?(?:Pro|프로)\s?(?:Max|맥스)"),
    ),
)
IPHONE_15 = IPHONE_14.renumbered("14", "15")

SITE = Site()
RULES = CleaningRules()
CATALOG = Catalog((IPHONE_14, IPHONE_13))

# Storage sizes match only when not adjacent to other digits; 1 means 1 TB.
STORAGE_PATTERN = r"(?<!\d)(64|128|256|512|1)(?!\d)"
STORAGE_SIZES = {"64": 64, "128": 128, "256": 256, "512": 512, "1": 1024}

# Condition keywords, also used as tag values: "unopened" and "for parts".
SEALED_TAG = "미개봉"
FOR_PARTS_TAG = "부품용"

# Scratch, crack, burn-in, blemish, damage and dent. Each matches only if closely followed by an affirming word.
DEFECT_TAGS = ("기스", "깨짐", "잔상", "흠집", "파손", "찍힘")
DEFECT_AFFIRMATION = r".{0,10}(?:있|존재|정도)"

# AppleCare+: the tag, its spelling variants, and the words that indicate active coverage.
CARE_PLAN_TAG = "애플케어플러스"
CARE_WORDS = ("케어", "캐어", "애케", "애캐", "애케플", "애캐플")
CARE_AFFIRMATION = r".{0,15}(?:포함|까지|있|적용)"

CONDITION_TAGS = (SEALED_TAG, *DEFECT_TAGS, FOR_PARTS_TAG, CARE_PLAN_TAG)

# Battery health: match a number with a percent unit, falling back to a bare number.
BATTERY_WORD = "배터리"
BATTERY_PATTERNS = (
    r"^.*배터리.{0,7}(\d{2,3}).{0,3}\s*(?:프로|%|퍼)",
    r"^.*배터리.{0,7}(\d{2,3})",
)
# Values outside this range are cycle counts or other false matches.
PLAUSIBLE_BATTERY_RANGE = (50, 100)

# Title keywords for wanted ads (buying, looking for, swap wanted), accessories (case, film, tempered glass, camera
# ring, empty box, card wallet) and accessories bundled with a phone (included, given away). All without spaces.
WANTED_WORDS = ("삽니다", "구해요", "구합니다", "구매합니다", "교환원해요")
ACCESSORY_WORDS = ("케이스", "필름", "강화유리", "보호링", "빈박스", "카드지갑")
BUNDLE_WORDS = ("포함", "증정")
# Body phrases that identify untitled wanted ads and accessories: "am looking for" and "the phone is not included".
WANTED_PHRASE = "찾고있"
ACCESSORY_PHRASE = "폰은포함이아"

# Sentinels for missing values in the attribute tables.
NO_MODEL = "None"
NO_BATTERY = -1
NO_LOCATION = "-"

# The pattern for sellers' chat links, and the URL substring that identifies a shared placeholder photo.
CONTACT_PATTERN = r"https://chat\.example/o/[0-9a-z]+"
PLACEHOLDER_PHOTO = "/static/"
