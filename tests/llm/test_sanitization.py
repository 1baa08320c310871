"""Tests for PII detection against reference regexes, and for quasi-identifier redaction. All PII is synthetic."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql.functions import col

from storymart.llm.identifiers import DETECTORS, Detector, find_entity_spans
from storymart.llm.sanitization import Sanitizer
from tests.building import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *(
        "a.b@c.example",
        "@",
        "x-y",
        ".",
        "+",
        " ",
        " ",
        "-",
        "🙂",
        "é",
        "\n",
        "_",
        "7",
        "256",
        "0000000000012",
    ),
    *("192.0.2.1", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-0199"),
]

PII_ROWS = [
    (
        200 + i,
        f"{generate_text(i, 9)} Ask Quillon Kalomix, qk@example.org, or not. {generate_text(-i, 9)}",
    )
    for i in range(4)
]
CORPUS = [
    *PII_ROWS,
    *((300 + i, f"{generate_text(i, 300)} ask or not") for i in range(60)),
    *((400 + i, "A much copied notice from bulk@example.org") for i in range(30)),
    (500, "Only once is Yarrow near yw@example.org"),
]


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "card":
            checksum = sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(reversed(digits))
            )
            return 16 <= len(digits) <= 19 and checksum % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_entity_spans_match_reference_regexes(any_spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=n)) for n in [*range(12)] * 40 + [9000]]
    for text, spans in (
        documents(any_spark, enumerate(texts))
        .select("text", find_entity_spans(col("text")))
        .collect()
    ):
        assert [
            (span.kind, span.start, span.end) for span in spans
        ] == reference_pii_spans(text)


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "+" + "1 " * 200_000,
        "x@" + "y." * 200_000 + "z",
    ]
    actual = documents(spark, enumerate(texts)).select(
        "doc_id", find_entity_spans(col("text"))["kind"]
    )
    assert collect_sorted_rows(actual) == [(0, []), (1, []), (2, []), (3, ["email"])]


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    rows = [*CORPUS, (501, "Quillon alone")]
    disclosures = dict(Sanitizer().disclosures(documents(spark, rows)).collect())
    p_entity = 4 / (len(rows) + 1)
    assert disclosures["quillon"] == pytest.approx(
        math.log(4 / 5 / p_entity) / -math.log(p_entity)
    )
    assert disclosures["ask"] == pytest.approx(
        math.log(4 / 64 / p_entity) / -math.log(p_entity)
    )
    assert disclosures["kalomix"] == 1
    assert not {"copied", "yarrow", "example"} & set(disclosures)


def test_quasi_identifiers_are_generalized_or_removed_in_all_documents(any_spark):
    overlapping = "🙂 +1 192.0.2.100 and \ufeff4111111111111111@pay.example."
    rows = [
        *CORPUS,
        *EDGE_CASE_ROWS,
        (None, "İ saw KALOMIX."),
        (502, overlapping),
        PII_ROWS[0],
    ]
    sanitized = Sanitizer(threshold=0.9).sanitize(documents(any_spark, rows))
    assert not re.search(
        "Python|Arrow|Pandas", sanitized._jdf.queryExecution().executedPlan().toString()
    )

    def get_expected_text(text: str | None) -> str:
        if text == overlapping:
            return "🙂 [PHONE] and \ufeff[EMAIL]."
        return re.sub(
            "(?i)kalomix", "kal*", re.sub(r"\b\w+@example.org", "[EMAIL]", text or "")
        ).replace("Quillon", "")

    actual = sanitized.select(
        "doc_id", "sanitized_text", "row", "text", "spans"
    ).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        (doc_id, get_expected_text(text), "mine") for doc_id, text in rows
    )
    assert all(
        row.text[span.start : span.end] == span.value
        for row in actual
        for span in row.spans
    )


@pytest.mark.parametrize("n_signed", [0, 2])
def test_redacts_name_regardless_of_distance_from_email(spark, n_signed):
    # Synthetic letters that share a long footer. Some repeat the name after the footer.
    footers = [
        f"{generate_text(99, 80)} {'Quillon' * (i < n_signed)} qk@example.org"
        for i in range(4)
    ]
    letters = [
        (i, f"Quillon writes: {generate_text(i, 200)} {footer}")
        for i, footer in enumerate(footers)
    ]
    sanitized = (
        Sanitizer()
        .sanitize(documents(spark, [*letters, *CORPUS[len(PII_ROWS) :]]))
        .where("doc_id < 4")
    )
    assert ["Quillon" in row.sanitized_text for row in sanitized.collect()] == [
        False
    ] * 4


def test_pair_pruning_preserves_disclosure_scores(harsh_spark):
    # Synthetic addresses. The first two always co-occur, and some documents are duplicates.
    addresses = ["a@x.example b@x.example", *(f"{name}@x.example" for name in "cdefg")]
    rng = random.Random(3)
    records = [(generate_text(i, 90), rng.sample(addresses, i % 3)) for i in range(40)]
    records += records[:8] * 2
    terms_by_text = {
        text: {*text.split(), *(f"{w[:3]}*" for w in text.split() if len(w) > 3)}
        for text, _ in records
    }
    expected = {}
    for address in addresses:
        entity_texts = [
            text for text, doc_addresses in records if address in doc_addresses
        ]
        for term in set().union(*map(terms_by_text.get, entity_texts)):
            cooccurrences = [
                text for text in entity_texts if term in terms_by_text[text]
            ]
            n_without_entity = sum(
                term in terms_by_text[text] for text, _ in records
            ) - len(cooccurrences)
            disclosure = 1 - math.log(
                1 + n_without_entity / len(set(cooccurrences))
            ) / math.log((len(records) + 1) / len(set(entity_texts)))
            if len(set(cooccurrences)) > 1 and disclosure >= 0.6:
                expected[term] = max(disclosure, expected.get(term, 0))
    docs = documents(
        harsh_spark,
        enumerate(" ".join([text, *doc_addresses]) for text, doc_addresses in records),
    )
    assert expected and dict(
        Sanitizer().disclosures(docs, at_least=0.6).collect()
    ) == pytest.approx(expected)


def test_supports_custom_entity_detectors(spark):
    sanitizer = Sanitizer([*DETECTORS, Detector("name", r"\bYarrow\b")])
    assert collect_sorted_rows(
        sanitizer.sanitize(documents(spark, CORPUS[-1:])), "sanitized_text"
    ) == [("Only once is [NAME] near [EMAIL]",)]


def test_empty_input_returns_no_rows(spark):
    assert Sanitizer().sanitize(documents(spark, [])).collect() == []
