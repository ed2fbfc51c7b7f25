"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import hashlib
import random
import re
import time

import pyarrow as pa
import pytest

from tallyforge.llm import pii
from tallyforge.llm.pii_candidates import find_candidates
from tallyforge.llm.pii_examples import generate_labelled_sentences
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    with_conflicting_columns,
)
from tests.support import rows_of


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def luhn_checksum(value):
    reversed_digits = enumerate(reversed(extract_digits(value)))
    return (
        sum(
            2 * digit - 9 * (digit > 4) if i % 2 else digit
            for i, digit in reversed_digits
        )
        % 10
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and not luhn_checksum(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
PII_CASES = {
    "é😀 write ann@mail.example.org or +1 (202) 555-0143": "é😀 write [email] or [phone]",
    "You can call the night desk on 2025550143 until six": "You can call the night desk on [telephone] until six",
    "Questions go to (202) 555-0178.": "Questions go to [telephone].",
    "Try jo.doe [at] example [dot] org instead": "Try [mailbox] instead",
    "She typed her Visa as 4111 1111 1111 1112 by mistake": "She typed her Visa as [payment] by mistake",
    "His SSN, 219-09-9999, leaked": "His SSN, [ssn], leaked",
    "Pay into GB82WEST12345698765432 by Friday": "Pay into [iban] by Friday",
    "Maria was born on 14 March 1985 in Lima": "Maria was born on [birthdate] in Lima",
    "They moved to 742 Evergreen Road last year": "They moved to [street] last year",
    "Blocked 2001:db8:85a3::8a2e:370:7334 today": "Blocked [netaddress] today",
}
NON_PII_TEXTS = [
    "Your order number 2025550143 has shipped",
    "The treaty was signed on 14 March 1985 in Lima",
    "ISBN 978-3-16-148410-0, second edition",
    "It ran from 1939-1945 and cost 1 250 000 000 USD",
    "The train leaves at 12:30:45 sharp, and pi is 3.14159265",
    "Look at example.com for version 300.1.2.3",
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.train_pii_model(spark)


def reference_report(doc_id, text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_redaction_depends_on_context(spark, model):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, make_document_rows([*PII_CASES, *NON_PII_TEXTS]))
    )
    redacted = dict(rows_of(pii.redact_pii(documents_df, model), "text", "clean_text"))
    assert redacted == PII_CASES | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))


def test_recall_and_false_positive_rate_on_held_out_sentences(spark, model):
    texts, labelled_spans = zip(*generate_labelled_sentences(1500, seed=1))
    detections = dict(
        pii.find_pii(
            make_documents_df(spark, make_document_rows(texts)), model
        ).collect()
    )
    is_detected = [
        any(
            detection.start <= span["start"] and detection.end >= span["end"]
            for detection in detections[doc_id]
        )
        for doc_id, doc_spans in enumerate(labelled_spans)
        for span in doc_spans
    ]
    is_false_positive = [
        bool(detections[doc_id])
        for doc_id, doc_spans in enumerate(labelled_spans)
        if not doc_spans
    ]
    assert sum(is_detected) > 0.97 * len(is_detected) and sum(
        is_false_positive
    ) < 0.12 * len(is_false_positive)


def test_scans_adversarial_input_in_linear_time():
    pattern_triggers = " a@b.c 1.2.3.4 +1 x at y.z :: DE001234 1 A St"
    start_time = time.process_time()
    find_candidates(
        pa.array(
            [
                unit * 100_000 + pattern_triggers
                for unit in ("a", "7", "a.", "+1(", "1.", "a@", ":", "a at ")
            ]
        )
    )
    assert time.process_time() - start_time < 30
