"""Redact personal data (PII) and the terms that could be used to re-identify it.

Every e-mail address, IP address, card number, phone number and listed name is a protected entity. Masking it is
not enough if a term, such as a surname, occurs almost exclusively in documents that mention the entity. Over all
N documents, the disclosure score of a term t for an entity c is

    PMI(c; t) / IC(c) = log(N n(c, t) / (n(c) n(t))) / log(N / n(c))

where n is the document frequency. This is the fraction of the information content of c that t reveals: 0 if the
term is independent of the entity, and 1 if it only occurs with it. In documents that mention an entity, terms above
one threshold are generalised until they fall below it, and terms above a second are removed, regardless of position.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haggle.functions.expressions import register_pickle_by_value
from haggle.llm.batches import apply_row_udf, iter_slices, to_valid_utf8
from haggle.llm.identifiers import Span, canonical_value, find_identifiers
from haggle.llm.rows import pack_rows, unpack_rows
from haggle.scaling.joins import GroupSummary, apply_bloom_filter
from haggle.session import checkpoint_dataframe

register_pickle_by_value(__name__)

NAME, TERM = "name", "term"
_TERM = re.compile(r"\w+")
_MAX_BUFFERED_TERMS = 2**18
_MENTIONS_TYPE = pa.struct(
    {"entities": pa.list_(pa.int64()), "terms": pa.list_(pa.string())}
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration of protected entities and redaction thresholds.

    A term co-occurs with an entity if it appears anywhere in the same document, and a pair is only scored if it
    co-occurs in at least ``min_support`` documents. ``names`` are matched case-insensitively as whole words.
    ``broader`` is a taxonomy mapping lower-case terms to their parents, such as a village to its county. An occurrence
    of a term also counts towards its ancestors, so they may exceed the threshold too. A term is replaced by its nearest
    ancestor below the threshold, falling back to the root. Terms with no parent are replaced by a placeholder for
    their class: number, name or word.
    """

    generalise_at: float = 0.85
    remove_at: float = 0.99
    min_support: int = 2
    names: tuple[str, ...] = ()
    broader: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def _name_pattern(self) -> re.Pattern:
        longest_first = sorted(filter(None, self.names), key=len, reverse=True)
        return re.compile(
            rf"(?<!\w)(?:{'|'.join(map(re.escape, longest_first))})(?!\w)",
            re.IGNORECASE,
        )

    def entities(self, text: str) -> list[Span]:
        """Return the spans of protected entities in a text, sorted by start offset."""
        name_spans = (
            [Span(NAME, *match.span()) for match in self._name_pattern.finditer(text)]
            if any(self.names)
            else []
        )
        return sorted(find_identifiers(text) + name_spans, key=lambda span: span.start)

    def lineage(self, term: str) -> list[str]:
        """Return a term's ancestors, nearest first. A cycle in the taxonomy is traversed only once."""
        ancestors, seen = [], {term.lower()}
        while (
            term := self.broader.get(term.lower())
        ) is not None and term.lower() not in seen:
            ancestors.append(term)
            seen.add(term.lower())
        return ancestors

    def with_broader(self, terms: set[str]) -> set[str]:
        """Return the given lower-case terms together with all their ancestors."""
        ancestors = {
            ancestor.lower()
            for term in self.broader.keys() & terms
            for ancestor in self.lineage(term)
        }
        return terms | ancestors if ancestors else terms

    def stand_in(self, term: str, disclosures: Mapping[str, float]) -> str:
        """Return the replacement for a term, given the disclosure scores of the high-risk terms in its text."""
        if disclosures[term.lower()] >= self.remove_at:
            return ""
        if ancestors := self.lineage(term):
            return next(
                (
                    ancestor
                    for ancestor in ancestors
                    if ancestor.lower() not in disclosures
                ),
                ancestors[-1],
            )
        return (
            "[number]"
            if term.isdigit()
            else "[name]" if term[0].isupper() else "[word]"
        )


def _find_terms_outside_entities(text: str, entities: list[Span]) -> list[re.Match]:
    terms, offset = [], 0
    for span in entities:
        terms += _TERM.finditer(text, offset, span.start)
        offset = max(offset, span.end)
    return [*terms, *_TERM.finditer(text, offset)]


def _extract_distinct_terms(
    policy: RedactionPolicy, text: str, entities: list[Span]
) -> set[str]:
    """Return the distinct lower-case terms outside the entity spans, plus their taxonomy ancestors."""
    terms = (
        (term[0] for term in _find_terms_outside_entities(text, entities))
        if entities
        else _TERM.findall(text)
    )
    return policy.with_broader(set(map(str.lower, terms)))


def _extract_mentions(
    policy: RedactionPolicy, text: str
) -> tuple[list[int], list[str]] | None:
    """Return a text's distinct entities and terms, or None if it has no entities.

    Entities are hashed so that their raw values are never written out.
    """
    if not (spans := policy.entities(text)):
        return None
    entity_hashes = {
        xxhash.xxh64_intdigest(canonical_value(text, span).encode()) - 2**63
        for span in spans
    }
    return sorted(entity_hashes), sorted(_extract_distinct_terms(policy, text, spans))


def _count_terms(
    policy: RedactionPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts per term, pre-aggregated within each task in a bounded buffer."""
    counts = Counter()

    def flush_counts() -> pa.RecordBatch:
        terms = pa.array(list(counts), pa.string())
        doc_counts = pa.array(list(counts.values()), pa.int64())
        counts.clear()
        return pa.record_batch({"term": terms, "with_term": doc_counts})

    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            for text in batch["text"][row_slice].to_pylist():
                counts.update(
                    _extract_distinct_terms(policy, text, policy.entities(text))
                )
            if len(counts) > _MAX_BUFFERED_TERMS:
                yield flush_counts()
    yield flush_counts()


def _aggregate_mentions(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per distinct text that mentions an entity, with its row count in ``copies``."""
    mentions = apply_row_udf(partial(_extract_mentions, policy), _MENTIONS_TYPE, "text")
    doc_mentions = docs.select(
        F.xxhash64("text").alias("text_hash"), mentions.alias("found")
    ).filter(F.isnotnull("found"))
    deduplicated = doc_mentions.groupBy("text_hash", "found").agg(
        F.count("*").alias("copies")
    )
    return checkpoint_dataframe(deduplicated.select("text_hash", "copies", "found.*"))


def _build_candidate_pairs(
    docs: DataFrame, policy: RedactionPolicy, threshold: float
) -> DataFrame:
    """Build each text's entity-term pairs, pruning those whose marginal counts rule out support or ``threshold``.

    Since n(c, t) <= n(c), a disclosure score of d requires n(t) <= n(c) (N / n(c)) ^ (1 - d).
    Every term satisfies this bound when d = 0.
    """
    mentions = _aggregate_mentions(docs, policy)
    text_entities = mentions.select(
        "text_hash", "copies", F.explode("entities").alias("entity")
    )
    entity_counts = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("with_entity")
    )
    entity_counts = entity_counts.filter(F.col("with_entity") >= policy.min_support)
    information = F.log(docs.count() / F.col("with_entity"))
    # Round up so that floating-point error cannot drop a pair exactly at the threshold.
    max_term_count = F.ceil(F.col("with_entity") * F.exp((1 - threshold) * information))
    text_entities = GroupSummary(entity_counts, ["entity"]).attach(
        text_entities, ["text_hash"]
    )
    text_entities = checkpoint_dataframe(
        text_entities.withColumns(
            {"information": information, "ceiling": max_term_count}
        )
    )

    upper_bounds = text_entities.groupBy("text_hash").agg(
        F.max("ceiling").alias("ceiling")
    )
    text_terms = GroupSummary(upper_bounds, ["text_hash"]).attach(
        mentions, ["text_hash"], "left"
    )
    text_terms = text_terms.select(
        "text_hash", "copies", "ceiling", F.explode("terms").alias("term")
    )
    # Texts with entities give a lower bound on n(t) and an upper bound on n(c, t), so most terms skip the full count.
    may_be_rare = F.sum("copies") <= F.max("ceiling")
    may_have_support = (
        F.sum(F.when(F.isnotnull("ceiling"), F.col("copies"))) >= policy.min_support
    )
    candidate_terms = checkpoint_dataframe(
        text_terms.groupBy("term")
        .agg((may_be_rare & may_have_support).alias("is_wanted"))
        .filter("is_wanted")
    )
    texts = docs.select(to_valid_utf8().alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_terms, policy), "term STRING, with_term BIGINT"
    )
    term_counts = (
        apply_bloom_filter(partial_counts, candidate_terms, ["term"])
        .groupBy("term")
        .agg(F.sum("with_term").alias("with_term"))
    )
    term_counts = term_counts.filter(F.col("with_term") >= policy.min_support)

    is_rare = F.col("with_term") <= F.col("ceiling")
    rare_terms = (
        GroupSummary(term_counts, ["term"])
        .attach(text_terms, ["text_hash"])
        .filter(is_rare)
        .drop("copies", "ceiling")
    )
    return (
        rare_terms.join(text_entities.hint("merge"), "text_hash")
        .filter(is_rare)
        .drop("ceiling")
    )


def _score_disclosures(candidates: DataFrame, policy: RedactionPolicy) -> DataFrame:
    grouped = candidates.groupBy(
        "entity", "term", "with_entity", "with_term", "information"
    )
    pairs = grouped.agg(F.sum("copies").alias("together")).filter(
        F.col("together") >= policy.min_support
    )
    mutual_information = F.col("information") + F.log(
        F.col("together") / F.col("with_term")
    )
    disclosure = F.zeroifnull(F.try_divide(mutual_information, "information"))
    return pairs.select(
        "entity",
        "term",
        "together",
        "with_entity",
        "with_term",
        disclosure.alias("disclosure"),
    )


def term_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the counts and ``disclosure`` score of each ``entity`` hash and ``term`` pair that meets minimum support.

    Useful for tuning the policy thresholds.
    """
    return _score_disclosures(_build_candidate_pairs(docs, policy, threshold=0), policy)


def _sanitise_text(
    policy: RedactionPolicy, text: str, revealing: list[dict] | None
) -> tuple[str | None, list[Span]]:
    """Return the sanitised text (None if unchanged) and the spans replaced in the original."""
    if not (spans := policy.entities(text)):
        return None, []
    disclosures = {entry["term"]: entry["disclosure"] for entry in revealing or []}
    if disclosures:
        spans += [
            Span(TERM, *term.span())
            for term in _find_terms_outside_entities(text, spans)
            if term[0].lower() in disclosures
        ]
        spans.sort(key=lambda span: span.start)
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            replacement = (
                policy.stand_in(text[start:end], disclosures)
                if kind == TERM
                else f"[{kind.upper()}]"
            )
            parts += [text[offset:start], replacement]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]]), spans


def _sanitise_documents(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    candidates = checkpoint_dataframe(
        _build_candidate_pairs(docs, policy, policy.generalise_at)
    )
    high_risk_pairs = _score_disclosures(candidates, policy).filter(
        F.col("disclosure") >= policy.generalise_at
    )
    matched = GroupSummary(
        high_risk_pairs.select("entity", "term", "disclosure"), ["entity", "term"]
    ).attach(candidates, ["text_hash"])
    max_scores = matched.groupBy("text_hash", "term").agg(
        F.max("disclosure").alias("disclosure")
    )
    # Each collected list is bounded by the length of its text, regardless of the number of duplicates.
    terms_by_text = max_scores.groupBy("text_hash").agg(
        F.collect_list(F.struct("term", "disclosure")).alias("revealing")
    )

    packed = pack_rows(docs, id="doc_id", text_hash=F.xxhash64("text"))
    joined = GroupSummary(terms_by_text, ["text_hash"]).attach(packed, ["id"], "left")
    result_type = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})
    edits = joined.withColumn(
        "edit",
        apply_row_udf(
            partial(_sanitise_text, policy), result_type, "row.text", F.col("revealing")
        ),
    )
    return edits.select(
        "row", F.coalesce("edit.text", "row.text").alias("sanitised"), "edit.spans"
    )


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add the ``sanitised`` text and the ``spans`` replaced in the original (kind, start and end in code points).

    The kinds are email, ip, card, phone, name and term. Spans are sorted by start offset, then by kind in that order.
    Spans of different kinds may overlap, in which case they are replaced together. Texts are scanned in full, and
    those that are null, empty or have no entities are returned unchanged with no spans. Duplicate rows are all counted
    and returned. An entity that appears in every document has zero information content, so no term discloses it.
    Other columns pass through unless their names collide with an output column, and empty input gives empty output.
    ``docs`` is scanned three times and should be persisted.
    """
    return unpack_rows(
        _sanitise_documents(docs, policy), sanitised="sanitised", spans="spans"
    )


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    length: str | None = None,
) -> DataFrame:
    """Sanitise ``text`` as in ``find_personal_data``, preserving all rows and columns.

    ``length`` names an optional character count column, which is recomputed for rows whose text changes.
    """
    row, text = F.col("row"), F.col("sanitised")
    updated_row = row.withField("text", text)
    if length:
        updated_row = updated_row.withField(
            length, F.length(text).cast(docs.schema[length].dataType)
        )
    return unpack_rows(
        _sanitise_documents(docs, policy).withColumn(
            "row", F.when(F.size("spans") > 0, updated_row).otherwise(row)
        )
    )
