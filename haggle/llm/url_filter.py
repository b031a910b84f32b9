"""URL filtering by site and pattern rules, using only Spark SQL functions.

Each rule consists of a regular expression and the literal tokens that a matching URL must contain. Rules are
indexed in a hash table by whichever of their tokens is least frequent across all URLs. Looking up a URL's tokens
returns a few candidate rules, regardless of the total rule count, and only their regular expressions are evaluated.

A blocklist with millions of sites is passed as a DataFrame instead. Its index is then also a DataFrame, joined
with the tokens of the distinct URLs, so that no single process holds the whole list.
"""

import re
import string
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haggle.functions.expressions import constant_array, prevent_pushdown
from haggle.llm.rows import pack_rows, unpack_rows
from haggle.scaling.joins import BROADCAST_BYTES, GroupSummary, apply_bloom_filter
from haggle.session import checkpoint_dataframe, get_shuffle_partitions
from haggle.sources.tables import listed

ALLOW, BLOCK = "allow", "block"
# Host name keywords that indicate a gambling, adult, pharmacy, spam or tracking site.
UNWANTED_HOST_WORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
    "adserver",
)

_URL_PARTS = r"(?s)://([^/?#]*)(([^?#]*).*)"
_TOKEN_BOUNDARY = r"(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# An alphanumeric run in a rule is guaranteed to be a whole URL token only if the rule delimits it on both sides.
_WHOLE_TOKEN = re.compile(r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])")
# Added to every URL's tokens, so it serves as the index key for rules that have no tokens.
_CATCH_ALL_TOKEN = ""
_ENTRY_SCHEMA = "struct<precedence: int, token: string, regex: string, verdict: string, rule: string, pattern: string>"
_ENTRY_BYTES = 128
_RULE_SCHEMA = "struct<verdict: string, name: string, is_site: boolean, regex: string, tokens: array<string>>"
# Regex prefix and suffix around the host in a site rule.
_SUBDOMAINS, _HOST_END = r"\A(?:[^/?#]*\.)?", r"(?![^/?#])"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule. ``regex`` is matched against the lower-cased host followed by the rest of the URL."""

    verdict: str
    name: str
    is_site: bool
    regex: str
    tokens: tuple[str, ...]

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict}")


Rules = Sequence[Rule] | DataFrame


def _extract_whole_tokens(text: str) -> tuple[str, ...]:
    return tuple(token.lower() for token in _WHOLE_TOKEN.findall(text))


def build_site_rule(verdict: str, host: str, path: str = "") -> Rule:
    """Build a rule matching a lower-case host and all its subdomains, where the URL path starts with ``path``."""
    if re.search("[/?#A-Z]", host) or not re.fullmatch("(/[^?#]*)?", path):
        raise ValueError(f"Not a lower-case host and a path: {host} {path}")
    regex = _SUBDOMAINS + re.escape(host) + _HOST_END + re.escape(path)
    return Rule(
        verdict,
        host + path,
        True,
        regex,
        _extract_whole_tokens(f".{host}{path or '/'}"),
    )


def build_pattern_rule(verdict: str, pattern: str, in_host: bool = False) -> Rule:
    """Build a rule matching a pattern anywhere after the scheme, or only in the host, ignoring ASCII case.

    ``*`` matches any text, ``^`` an alphanumeric token boundary, and a trailing ``|`` the end of the URL.
    """
    wildcard = "[^/?#]*?" if in_host else ".*?"
    parts = [
        _TOKEN_BOUNDARY.join(map(re.escape, part.split("^")))
        for part in pattern.removesuffix("|").split("*")
    ]
    # The first match of each part is sufficient, so atomic groups can prevent catastrophic backtracking on wildcards.
    prefix = "".join(f"(?>{wildcard}{part})" for part in parts[:-1])
    end_anchor = r"\z" if pattern.endswith("|") else ""
    return Rule(
        verdict,
        pattern,
        False,
        rf"(?is)\A{prefix}{wildcard}{parts[-1]}{end_anchor}",
        _extract_whole_tokens(pattern),
    )


BLOCKED_HOST_RULES = tuple(
    build_pattern_rule(BLOCK, f"^{word}^", in_host=True) for word in UNWANTED_HOST_WORDS
)


def build_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Convert rules to a DataFrame with the ``Rule`` fields, which can be unioned with ``build_site_rule_table`` output."""
    return listed(
        spark, "rule", constant_array(map(asdict, rules), _RULE_SCHEMA)
    ).select("rule.*")


def build_site_rule_table(sites: DataFrame) -> DataFrame:
    """Build a rule table from each row's ``verdict``, ``host`` and ``path``, equivalent to ``build_site_rule``.

    A null path is treated as empty, and other columns are ignored. An invalid row fails the job, since skipping it
    would let a blocklisted site through.
    """
    verdict = F.col("verdict")
    host = F.col("host")
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        verdict.isin(ALLOW, BLOCK)
        & ~host.rlike("[/?#A-Z]")
        & path.rlike(r"\A(/[^?#]*)?\z")
    )
    error_message = F.concat_ws(
        " ", F.lit("Not a verdict, a lower-case host and a path:"), verdict, host, path
    )
    host_regex, path_regex = (
        F.regexp_replace(part, r"\p{Punct}", r"\\$0") for part in (host, path)
    )
    delimited = F.concat(F.lit("."), host, F.when(path == "", "/").otherwise(path))
    tokens = F.regexp_extract_all(delimited, F.lit(_WHOLE_TOKEN.pattern), 0)
    return sites.select(
        F.when(is_valid, verdict)
        .otherwise(F.raise_error(error_message))
        .alias("verdict"),
        F.concat(host, path).alias("name"),
        F.lit(True).alias("is_site"),
        F.concat(F.lit(_SUBDOMAINS), host_regex, F.lit(_HOST_END), path_regex).alias(
            "regex"
        ),
        F.transform(tokens, lambda token: F.lower(token)).alias("tokens"),
    )


def _extract_host(url: str) -> Column:
    host = F.coalesce(F.regexp_extract(url, _URL_PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: str) -> Column:
    return F.concat_ws("", _extract_host(url), F.regexp_extract(url, _URL_PARTS, 2))


def _tokenize_url(normalized_url: Column) -> Column:
    space_delimited = F.lower(F.regexp_replace(normalized_url, "[^A-Za-z0-9]+", " "))
    return F.array_distinct(
        F.array_append(F.split(space_delimited, " "), _CATCH_ALL_TOKEN)
    )


def count_token_frequencies(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url"
) -> dict[str, int]:
    """Count the URLs containing each rule token. The result size is bounded by the number of rule tokens."""
    tokens = sorted({token for rule in rules for token in rule.tokens})
    rule_tokens = listed(pages.sparkSession, "token", constant_array(tokens, "string"))
    url_tokens = pages.select(
        F.explode(_tokenize_url(_normalize_url(url))).alias("token")
    )
    return dict(
        url_tokens.join(F.broadcast(rule_tokens), "token", "left_semi")
        .groupBy("token")
        .count()
        .collect()
    )


def build_rule_index(
    rules: Sequence[Rule], frequencies: Mapping[str, int]
) -> list[list[dict]]:
    """Build a hash table of rules keyed by their least frequent token and bucketed by that token's CRC-32."""

    def precedence_key(rule: Rule) -> tuple:
        order = (
            (len(rule.name), rule.verdict == BLOCK)
            if rule.is_site
            else (rule.verdict == ALLOW, len(rule.name))
        )
        return rule.is_site, order, rule.name

    buckets = [[] for _ in range(2 * len(rules) + 1)]
    for precedence, rule in enumerate(sorted(rules, key=precedence_key)):
        token = min(
            rule.tokens,
            key=lambda token: (frequencies.get(token, 0), -len(token)),
            default=_CATCH_ALL_TOKEN,
        )
        entry = {
            "precedence": precedence,
            "token": token,
            "regex": rule.regex,
            "verdict": rule.verdict,
        }
        entry["rule" if rule.is_site else "pattern"] = rule.name
        buckets[zlib.crc32(token.encode()) % len(buckets)].append(entry)
    return buckets


def _find_best_matching_entry(
    normalized_url: Column, buckets: list[list[dict]]
) -> Column:
    index = constant_array(buckets, f"array<{_ENTRY_SCHEMA}>")

    def lookup_entries(token: Column) -> Column:
        return F.filter(
            index[F.crc32(token.cast("binary")) % len(buckets)],
            lambda entry: entry["token"] == token,
        )

    candidates = F.flatten(F.transform(_tokenize_url(normalized_url), lookup_entries))
    return F.array_max(
        F.filter(
            candidates, lambda entry: F.regexp_like(normalized_url, entry["regex"])
        )
    )


def _build_index_table(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one ``entry`` per distinct rule, keyed by its least frequent ``token`` in ``url_tokens``."""
    is_site = F.col("is_site")
    name = F.col("name")
    verdict = F.col("verdict")
    by_length = F.array(F.length(name), (verdict == BLOCK).cast("int"))
    by_verdict = F.array((verdict == ALLOW).cast("int"), F.length(name))
    precedence = F.struct(
        is_site, F.when(is_site, by_length).otherwise(by_verdict), name
    ).alias("precedence")
    name_columns = F.when(is_site, name).alias("rule"), F.when(~is_site, name).alias(
        "pattern"
    )
    tokens = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(
        F.array(F.lit(_CATCH_ALL_TOKEN))
    )
    entry = F.struct(precedence, "regex", verdict, *name_columns).alias("entry")
    repartitioned = rules.repartition(
        get_shuffle_partitions(rules.sparkSession), "name"
    )
    rule_tokens = checkpoint_dataframe(
        repartitioned.select(entry, F.explode(tokens).alias("token"))
    )

    frequencies = GroupSummary(
        apply_bloom_filter(url_tokens.select("token"), rule_tokens, ["token"])
        .groupBy("token")
        .count(),
        ["token"],
    )
    rarest_token = F.min_by(
        "token", F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    )
    return (
        frequencies.attach(rule_tokens, ["entry"], "left")
        .groupBy("entry")
        .agg(rarest_token.alias("token"))
    )


def _join_best_matching_entry(packed_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-precedence matching ``entry`` from a rule table. Each distinct address is evaluated once."""
    addresses = checkpoint_dataframe(packed_rows.select("address").distinct())
    url_tokens = addresses.withColumn(
        "token", F.explode(_tokenize_url(F.col("address")))
    )
    index = GroupSummary(_build_index_table(rules, url_tokens), ["token"])
    candidates = index.attach(
        apply_bloom_filter(url_tokens, index.figures, ["token"]), ["address"]
    )
    matches = candidates.filter(F.regexp_like("address", F.col("entry.regex")))
    best_matches = GroupSummary(
        matches.groupBy("address").agg(F.max("entry").alias("entry")), ["address"]
    )
    return best_matches.attach(
        packed_rows.withColumn("row_hash", F.xxhash64(F.to_json("row"))),
        ["row_hash"],
        "left",
    )


def _apply_rules(pages: DataFrame, rules: Rules, url: str, default: str) -> DataFrame:
    path = F.coalesce(F.regexp_extract(url, _URL_PARTS, 3), F.lit(""))
    packed_rows = pack_rows(
        pages, host=_extract_host(url), path=path, address=_normalize_url(url)
    )
    if isinstance(rules, DataFrame):
        evaluated = _join_best_matching_entry(packed_rows, rules)
    elif (
        sum(_ENTRY_BYTES + len(rule.regex) + len(rule.name) for rule in rules)
        > BROADCAST_BYTES
    ):
        evaluated = _join_best_matching_entry(
            packed_rows, build_rule_table(pages.sparkSession, rules)
        )
    else:
        buckets = build_rule_index(rules, count_token_frequencies(pages, rules, url))
        evaluated = packed_rows.withColumn(
            "entry",
            prevent_pushdown(_find_best_matching_entry(F.col("address"), buckets)),
        )
    return evaluated.withColumn("verdict", F.coalesce("entry.verdict", F.lit(default)))


def judge_urls(
    pages: DataFrame, rules: Rules, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching site ``rule`` or ``pattern`` (otherwise null), and the ``verdict``.

    The longest matching site rule takes precedence, with block winning ties. If no site rule matches, allow patterns
    override block patterns. If nothing matches, the verdict is ``default``. A small enough rule list is sent to the
    tasks to avoid a shuffle. A larger list or a DataFrame is joined instead, with identical results.

    A URL that is null or lacks ``://`` has an empty host and path. URLs are never truncated, and all rows are returned,
    including duplicates. Other columns pass through unless they share an output name. Empty input yields empty output.
    """
    evaluated = _apply_rules(pages, rules, url, default)
    return unpack_rows(
        evaluated,
        host="host",
        path="path",
        rule="entry.rule",
        pattern="entry.pattern",
        verdict="verdict",
    )


def drop_blocked(
    pages: DataFrame, rules: Rules, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Return the rows that ``judge_urls`` allows, with their columns unchanged."""
    return unpack_rows(
        _apply_rules(pages, rules, url, default).filter(F.col("verdict") == ALLOW)
    )
