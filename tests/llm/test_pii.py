"""Tests for PII detection against reference regexes and count-based disclosure risk.

All names, addresses and numbers are synthetic.
"""

import math
import random
import re
from collections import Counter

import pytest

from iocflow.llm import pii
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, collect_rows


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _passes_luhn(digits):
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def _find_expected_entities(text):
    return tuple(
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in PATTERNS.items()
        if entity_type != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def _extract_spans(row):
    return tuple(span[:3] for span in row.spans)


def test_entities_match_reference_regexes(table):
    rng = random.Random(5)
    parts = [
        *"@.-+ (a1_\U0001f600",
        "a@b.example",
        "255.",
        "256",
        "007.",
        "1.2.3.4",
        "0.",
        "25",
    ]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0000", "٣"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1_500)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = pii.detect_pii(table(rows), threshold=2).collect()
    expected = [(doc_id, _find_expected_entities(text)) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, _extract_spans(row)) for row in result], expected)
    assert (
        min(Counter(span[0] for _, spans in expected for span in spans).values()) > 100
    )
    unchanged = [
        (doc_id, text) for doc_id, text in rows if not _find_expected_entities(text)
    ]
    assert_same_rows(
        [(row.doc_id, row.text) for row in result if not row.spans], unchanged
    )


def test_redaction_preserves_other_columns_and_handles_pathological_input(table):
    cases = {
        "\ufeff\U0001f600 a@b.example\ufeff, 1.2.3.4!": "\ufeff\U0001f600 [EMAIL]\ufeff, [IP]!",
        "root@10.0.0.1 and +4222222222222": "[EMAIL] and [PHONE]",
        "\xe9 1.1.1.1," * 20_000: "\xe9 [IP]," * 20_000,
        "a@" + "b." * 50_000 + "c": "[EMAIL]",
    }
    non_pii_texts = [None, "", "1 " * 100_000, "a" * 200_000 + " @", "9" * 200_000]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    docs_df = table(
        [(1, text, -1) for text in cases], "doc_id bigint, text string, n_chars bigint"
    )
    assert_same_rows(
        pii.redact_pii(docs_df, length_column="n_chars").collect(),
        [
            (1, new, -1 if new == old else len(new), *CONFLICTING_COLUMN_NAMES)
            for old, new in cases.items()
        ],
    )


@pytest.fixture(scope="module")
def letters():
    """Return texts where two terms disclose one email and another occurs only in duplicates."""
    signed = [
        f"the {generate_prose(i, 5)} Quixby, thornbury: ann@mail.example"
        for i in range(14)
    ]
    duplicates = ["the Zelmore bob@mail.example"] * 20
    unrelated = [f"the {generate_prose(-i, 5)}" for i in range(1, 200)]
    return [*signed, *duplicates, "the thornbury alone", *unrelated]


def test_disclosing_terms_are_generalised_or_redacted(table, letters, as_if_large):
    term_sets = [set(re.findall(r"\w+", text.lower())) for text in letters]
    entity_docs = [terms for terms, text in zip(term_sets, letters) if "ann@" in text]

    def discloses_entity(term):
        joint_freq, doc_freq = (
            sum(term in terms for terms in docs) for docs in (entity_docs, term_sets)
        )
        information = math.log(len(letters) / len(entity_docs))
        return (
            joint_freq >= 3
            and math.log(joint_freq / doc_freq) + information >= 0.9 * information
        )

    result = sorted(pii.detect_pii(table(enumerate(letters))).collect())
    for row, text in zip(result, letters, strict=True):
        words = re.finditer(r"\w+", text) if "ann@" in text else []
        term_spans = [
            ("term", *word.span())
            for word in words
            if discloses_entity(word[0].lower())
        ]
        assert _extract_spans(row) == (*_find_expected_entities(text), *term_spans)
    assert result[0].text == f"the {generate_prose(0, 5)} [REDACTED], th*: [EMAIL]"
    assert [row.text for row in result[33:35]] == [
        "the Zelmore [EMAIL]",
        "the thornbury alone",
    ]


def test_empty_table_has_no_pii(table):
    assert collect_rows(pii.detect_pii(table([]))) == []
