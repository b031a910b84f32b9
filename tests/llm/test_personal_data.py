"""Test PII detection against reference regexes and disclosure scores against manual counts. All PII is synthetic."""

import math
import random
import re
import time
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest

from haggle.llm.identifiers import IDENTIFIER_KINDS, canonical_value, find_identifiers
from haggle.llm.personal_data import (
    RedactionPolicy,
    find_personal_data,
    sanitise,
    term_disclosures,
)
from haggle.llm.queries import personal_data_spans
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_dataframe

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind in IDENTIFIER_KINDS
        for match in re.finditer(PATTERNS[kind], text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifiers_match_reference_regexes_on_fuzzed_text():
    rng = random.Random(0)
    fragments = [*"a_@@..  -+(é٣", "b.c", "1", "255.", "256", "007.", "1.2.3"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-", "9999"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(30_000)
    ]
    assert [find_identifiers(text) for text in texts] == [
        find_reference_spans(text) for text in texts
    ]
    assert {span.kind for text in texts for span in find_identifiers(text)} == set(
        IDENTIFIER_KINDS
    )


def test_scans_long_repetitive_text_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 300_000 + "@",
        "a@" * 150_000,
        "7" * 300_000 + ".1.1.1",
        "+1" + " " * 300_000,
    ):
        assert find_identifiers(text) == []
    assert time.process_time() - start_time < 5


def test_sample_corpus_spans_match_reference(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    rows = personal_data_spans(spark, data_dir).collect()
    for row in rows:
        spans = find_reference_spans(texts.pop(row.doc_id))
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("term")
            )
            == serialised_spans
        )
        assert spans or not row.spans
    assert not texts and any("term" in row.spans for row in rows)


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_removes_or_generalises_terms_by_disclosure_score(spark):
    entity_texts = [
        "ask Quillfeather in Oakvale at Q@example.org today",
        "mail q@example.org to ask Quillfeather of Oakvale",
        f"Oakvale ask q@example.org Quillfeather {'and ' * 30}QUILLFEATHER again",
    ]
    other_texts = [
        "Oakvale has a mill",
        "ask once 10.0.0.1",
        *(f"ask and {prose(seed, 9)}" for seed in range(95)),
    ]
    docs_df = make_documents(spark, entity_texts + other_texts)

    self_information = math.log(100 / 3)
    expected = {
        "quillfeather": 1,
        "oakvale": math.log(100 / 4) / self_information,
        "ask": math.log(100 / 99) / self_information,
    }
    assert dict(
        term_disclosures(docs_df).select("term", "disclosure").collect()
    ) == pytest.approx(expected)

    rows = (
        find_personal_data(docs_df, RedactionPolicy(broader={"oakvale": "a town"}))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitised for row in rows] == [
        "ask  in a town at [EMAIL] today",
        "mail [EMAIL] to ask  of a town",
        f"a town ask [EMAIL]  {'and ' * 30} again",
        "Oakvale has a mill",
        "ask once [IP]",
        *other_texts[2:],
    ]
    assert list(map(tuple, rows[0].spans)) == [
        ("term", 4, 16),
        ("term", 20, 27),
        ("email", 31, 44),
    ]


def test_disclosure_is_independent_of_distance_from_entity(spark):
    # The surname and email address are synthetic.
    filler = "and " * 30
    other_texts = [f"and {prose(seed, 9)}" for seed in range(97)]
    docs_df = make_documents(
        spark,
        [
            f"Quillfeather {filler}q@example.org {suffix}"
            for suffix in ("now", "soon", "late")
        ]
        + other_texts,
    )
    texts = [row.text for row in sanitise(docs_df).orderBy("doc_id").collect()]
    assert (
        texts
        == [f" {filler}[EMAIL] {suffix}" for suffix in ("now", "soon", "late")]
        + other_texts
    )


def test_document_frequency_excludes_surname_inside_email_address(spark):
    # The surname and email address are synthetic.
    docs_df = make_documents(
        spark,
        ["Quill quill@example.org"] * 2 + ["quill@example.org"] * 8 + ["and"] * 90,
    )
    assert [row.text for row in sanitise(docs_df).orderBy("doc_id").take(3)] == [
        " [EMAIL]",
        " [EMAIL]",
        "[EMAIL]",
    ]


def test_term_spans_match_brute_force_cooccurrence_counts(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    entities, term_spans = {}, {}
    for doc_id, text in texts.items():
        spans = find_identifiers(text)
        entities[doc_id] = {canonical_value(text, span) for span in spans}
        for _, start, end in spans:
            text = text[:start] + " " * (end - start) + text[end:]
        term_spans[doc_id] = {
            f"term:{match.start()}:{match.end()}": match[0].lower()
            for match in re.finditer(r"\w+", text)
        }
    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    for doc_id in texts:
        entity_counts.update(entities[doc_id])
        term_counts.update(terms := set(term_spans[doc_id].values()))
        pair_counts.update(product(entities[doc_id], terms))

    def is_disclosing(entity: str, term: str) -> bool:
        pair_count = pair_counts[entity, term]
        inverse_frequency = len(texts) / entity_counts[entity]
        return (
            pair_count >= 2
            and math.log(
                inverse_frequency * pair_count / term_counts[term], inverse_frequency
            )
            >= 0.85
        )

    for doc_id, spans in (
        personal_data_spans(spark, data_dir).select("doc_id", "spans").collect()
    ):
        doc_entities = entities[doc_id]
        expected = [
            span
            for span, term in term_spans[doc_id].items()
            if any(is_disclosing(entity, term) for entity in doc_entities)
        ]
        assert [
            span for span in spans.split(",") if span.startswith("term")
        ] == expected


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_redacts_disclosing_term_even_when_far_from_entity(spark):
    # The surname and addresses are synthetic.
    filler = "and " * 30
    entity_texts = [
        "Quillfeather q@example.org",
        "q@example.org Quillfeather",
        f"q@example.org {filler}Quillfeather",
    ]
    other_texts = ["Quillfeather alone", "Quillfeather 10.0.0.1", *["and"] * 9995]
    docs_df = make_documents(spark, entity_texts + other_texts)
    texts = [row.text for row in sanitise(docs_df).orderBy("doc_id").collect()]
    assert texts[:3] == ["[name] [EMAIL]", "[EMAIL] [name]", f"[EMAIL] {filler}[name]"]
    assert texts[3:] == ["Quillfeather alone", "Quillfeather [IP]", *other_texts[2:]]


def test_generalises_term_until_below_disclosure_threshold(spark):
    taxonomy = {
        "oakvale": "Fenshire",
        "fenshire": "Northland",
        "elmby": "Northland",
        "northland": "a region",
    }
    other_texts = [
        "Oakvale has a mill",
        *(f"Elmby {prose(seed, 9)}" for seed in range(96)),
    ]
    docs_df = make_documents(
        spark,
        [f"Oakvale q@example.org {suffix}" for suffix in ("now", "soon", "late")]
        + other_texts,
    )
    texts = [
        row.text
        for row in sanitise(docs_df, RedactionPolicy(broader=taxonomy))
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        texts
        == [f"Northland [EMAIL] {suffix}" for suffix in ("now", "soon", "late")]
        + other_texts
    )


def test_lineage_terminates_on_taxonomy_cycle():
    assert RedactionPolicy(broader={"a": "B", "b": "c", "c": "A"}).lineage("a") == [
        "B",
        "c",
    ]


def test_sanitises_edge_case_rows_overlapping_spans_names_and_trailing_pii(spark):
    long_text = prose(5, 100_000)
    redactions = {
        f"{long_text} 😀 x@example.org": f"{long_text} 😀 [EMAIL]",
        "call +4222222222222 or 1.2.3.4@example.org": "call [PHONE] or [EMAIL]",
        "ADA LANTERN, not Ada Lanterns": "[NAME], not Ada Lanterns",
    }
    rows = make_edge_case_rows() + [
        (None, text, None, None, None) for text in redactions
    ]
    docs_df = with_conflicting_columns(make_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    sanitised_df = sanitise(docs_df, RedactionPolicy(names=("Ada Lantern",)))
    assert sanitised_df.columns == docs_df.columns
    assert_rows_equal(
        sanitised_df.select(docs_df.columns[:5]),
        [(row[0], redactions.get(row[1], row[1]), *row[2:]) for row in rows],
    )
    assert_conflicting_columns_preserved(sanitised_df)


@pytest.mark.parametrize("copies", [0, 3])
def test_handles_empty_input_and_entity_in_every_document(spark, copies):
    sanitised_df = sanitise(make_documents(spark, ["write to a@example.org"] * copies))
    assert [row.text for row in sanitised_df.collect()] == ["write to [EMAIL]"] * copies
