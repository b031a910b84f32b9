"""Find errors in the keyword rules: false positives on negated mentions, and missing keywords and phrases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haggle import settings
from haggle.functions import attributes, meaning
from haggle.functions.expressions import prevent_pushdown
from haggle.functions.hangul import compose_hangul
from haggle.functions.text import (
    extract_all_matches,
    build_keyword_pattern,
    ascii_trim,
    contains_any,
)
from haggle.operators.cleaning import is_dealer_post
from haggle.scaling.joins import GroupSummary
from haggle.session import checkpoint_dataframe
from haggle.settings import RULES, CleaningRules

SEED_KEYWORDS = {
    "defect": settings.DEFECT_TAGS,
    "battery": (settings.BATTERY_WORD,),
    "care_plan": settings.CARE_WORDS,
}

# Scans space-separated tokens and captures each Hangul word with its context: the preceding token, and either
# the next two tokens or the end-of-line marker.
_WORD_CONTEXT_PATTERN = r"(?=(\S+ [가-힣]{2,} (?:\||\S+ \S+)))\S+ |\S+ "


def distinct_bodies(raw_df: DataFrame) -> DataFrame:
    """Return the distinct non-empty ``context`` values, each with its composed Hangul form as ``text``."""
    bodies = raw_df.select("context").filter(F.col("context") != "").distinct()
    return bodies.withColumn("text", prevent_pushdown(compose_hangul(F.col("context"))))


def negation_aware_tags(bodies: DataFrame, rules: CleaningRules = RULES) -> DataFrame:
    """Return each body's negation-aware condition ``tags`` and ``dealer`` flag alongside the plain keyword results."""
    null_storage = F.lit(None).cast("int")
    tagged = bodies.select(
        "context",
        attributes.render_tags(
            meaning.extract_asserted_condition_tags(F.col("text"))
        ).alias("tags"),
        meaning.has_asserted_dealer_keyword(F.col("text"), rules).alias("dealer"),
        attributes.render_tags(attributes.feature_tags(null_storage, "context")).alias(
            "plain_tags"
        ),
        is_dealer_post("context", rules).alias("plain_dealer"),
    )
    is_corrected = (F.col("tags") != F.col("plain_tags")) | (
        F.col("dealer") != F.col("plain_dealer")
    )
    return tagged.withColumn("corrected", is_corrected)


def _match_topic(text_col: str) -> Column:
    """Return the first topic with a seed keyword in the text, or null if none matches."""
    return F.coalesce(
        *[
            F.when(contains_any(text_col, words), topic)
            for topic, words in SEED_KEYWORDS.items()
        ]
    )


def _count_lines(bodies: DataFrame) -> DataFrame:
    """Count occurrences of each distinct ``line`` after masking URLs. Sellers often repeat the same lines."""
    lines = bodies.select(F.explode(F.split("text", "\n")).alias("line"))
    masked_line = F.when(
        F.col("line").contains("://"), F.regexp_replace("line", r"https?://\S+", "|")
    )
    return lines.groupBy(F.coalesce(masked_line, "line").alias("line")).agg(
        F.count("*").alias("mentions")
    )


def _count_word_contexts(lines: DataFrame) -> DataFrame:
    """Count each Hangul word per context window (``frame``). Numbers become ``0`` and line boundaries ``|``."""
    delimited_line = F.concat(
        F.lit("|"), F.regexp_replace("line", r"\p{Nd}+", "0"), F.lit("|")
    )
    tokens = F.array_join(extract_all_matches(delimited_line, r"\p{L}+|[0%|]"), " ")
    ngrams = lines.withColumn(
        "run", F.explode(extract_all_matches(tokens, _WORD_CONTEXT_PATTERN, 1))
    )
    ngram_counts = (
        ngrams.filter(F.col("run") != "")
        .groupBy("run")
        .agg(F.sum("mentions").alias("mentions"))
    )
    before, word, after = (F.get(F.split("run", " ", 3), index) for index in range(3))
    return ngram_counts.select(
        word.alias("phrase"),
        F.concat_ws(" _ ", before, after).alias("frame"),
        "mentions",
    )


def _mean_per_mention(value: Column) -> Column:
    """Aggregate to the mean weighted by ``mentions``. Nulls count as 0 unless all values are null."""
    return F.sum(F.col("mentions") * value) / F.sum("mentions")


def _find_candidate_keywords(lines: DataFrame) -> DataFrame:
    """Find words that share contexts with seed keywords. ``score`` is the seeds' mean share of a word's contexts."""
    topics = list(SEED_KEYWORDS)
    context_counts = checkpoint_dataframe(
        _count_word_contexts(lines).withColumn("known_topic", _match_topic("phrase"))
    )
    # Skip contexts containing a seed keyword: the word is only a modifier there, which says nothing about its own use.
    standalone_uses = context_counts.filter(_match_topic("frame").isNull())

    shares = [
        _mean_per_mention(F.when(F.col("known_topic") == topic, 1)).alias(topic)
        for topic in topics
    ]
    contexts = GroupSummary(
        standalone_uses.groupBy("frame").agg(*shares).dropna(how="all", subset=topics),
        ["frame"],
    )
    scores = [_mean_per_mention(F.col(topic)).alias(topic) for topic in topics]
    word_scores = (
        contexts.attach(standalone_uses, ["phrase"], "left")
        .groupBy("phrase", "known_topic")
        .agg(F.sum("mentions").alias("mentions"), *scores)
        .unpivot(["phrase", "known_topic", "mentions"], topics, "topic", "score")
    )

    seeds = [(topic, word) for topic in topics for word in SEED_KEYWORDS[topic]]
    edits = F.least(
        *[
            F.when(F.col("topic") == topic, F.levenshtein("phrase", F.lit(word)))
            for topic, word in seeds
        ]
    )
    kind = (
        F.when(F.isnotnull("known_topic"), "compound")
        .when(edits == 1, "spelling")
        .otherwise("synonym")
    )
    candidates = word_scores.filter(
        (edits > 0) & (F.coalesce("known_topic", "topic") == F.col("topic"))
    )
    return candidates.withColumn("kind", kind).drop("known_topic")


def _find_unmatched_phrases(lines: DataFrame) -> DataFrame:
    """Find non-negated clauses starting at a seed keyword. ``score`` is the fraction the plain keyword rules miss."""
    seed_pattern = build_keyword_pattern(
        word for words in SEED_KEYWORDS.values() for word in words
    )
    clauses = F.explode(
        extract_all_matches("line", f"(?s){seed_pattern}.+?(?:{meaning.CLAUSE_END}|$)")
    )
    clause_counts = (
        lines.withColumn("clause", clauses)
        .groupBy("clause")
        .agg(F.sum("mentions").alias("mentions"))
    )
    non_negated = clause_counts.filter(
        ~F.col("clause").rlike(f"{meaning.NEGATION}|{meaning.LAPSED}")
    )

    is_tagged = F.coalesce(
        *attributes.defect_tags("clause")
    ).isNotNull() | attributes.has_care_plan("clause")
    is_unmatched = ~is_tagged & (
        attributes.battery_health("clause") == settings.NO_BATTERY
    )
    phrase = F.regexp_replace(
        F.regexp_replace("clause", r"\p{Nd}+", "0"),
        build_keyword_pattern(settings.DEFECT_TAGS),
        "(defect)",
    )
    phrase_scores = non_negated.groupBy(
        _match_topic("clause").alias("topic"), ascii_trim(phrase).alias("phrase")
    ).agg(
        F.sum("mentions").alias("mentions"),
        _mean_per_mention(F.when(is_unmatched, 1)).alias("score"),
    )
    return phrase_scores.withColumn("kind", F.lit("wording"))


def discover_phrases(
    bodies: DataFrame, min_mentions: int = 3, min_score: float = 0.5
) -> DataFrame:
    """Return candidates for the defect, battery health and care plan keyword lists, for review.

    Each ``topic`` has four kinds of candidate: a ``spelling`` one syllable away from a seed keyword, a ``synonym``
    used in similar contexts, a ``compound`` that contains a seed keyword and so already triggers the rules
    (possibly as a false positive), and a ``wording`` after a seed keyword that the rules fail to match.
    """
    lines = checkpoint_dataframe(_count_lines(bodies))
    candidates = _find_candidate_keywords(lines).unionByName(
        _find_unmatched_phrases(lines)
    )
    filtered = candidates.filter(
        (F.col("mentions") >= min_mentions) & (F.col("score") >= min_score)
    )
    return filtered.select(
        "topic", "kind", "phrase", "mentions", F.round("score", 4).alias("score")
    )
