"""Tests for PII detection and redaction. All names, addresses, accounts and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from feedpulse.llm import jobs
from feedpulse.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    redact,
    train_span_classifier,
)
from tests.llm.support import (
    collect_by_id,
    get_executed_plan,
    prose,
    create_texts_df,
    with_conflicting_columns,
    write_corpus,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTION_CASES = {
    "Write to a.b@mail.example.com 😀 or 10.0.0.255.": "Write to [EMAIL] 😀 or [IP].",
    "Call (202) 555-0143 today": "Call [PHONE] today",
    "so +1 (202) 555-0143 4111111111111111 then": "so [PHONE] [CARD] then",
    "mail: jo [at] example [dot] org": "mail: [EMAIL]",
    "é😀 éloi.34@example.com\ufeffend": "é😀 [EMAIL]\ufeffend",
    "My SSN is 219-09-9999, thanks": "My SSN is [SSN], thanks",
    "IBAN DE89 3704 0044 0532 0130 00.": "IBAN [IBAN].",
    "the host 2001:db8::8a2e:370:7334 is up": "the host [IP] is up",
    "Dr. Maria Quintero said so": "Dr. [NAME] said so",
    "she lives at 12 Larch Hill Road, Apt 3": "she lives at [ADDRESS], Apt 3",
    "born on 1984-03-07 in town": "born on [BIRTH_DATE] in town",
}
NON_PII_TEXTS = [
    "order 1234567812345678 shipped at 12:30:45 on 2024-03-07",
    "in 2019 2020 2021, version 1.2.3, host 256.1.1.1",
    "the GNU General Public License of Saint Peter College",
    "The The The The",
    "serial 202-555-0143-77 and 000-00-0000",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_span_classifier(
        create_texts_df(spark, [*REDACTION_CASES, *NON_PII_TEXTS, None] * 20)
    )


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (match.start(), order, pii_type, match.end())
        for order, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(pii_type, start, end) for start, _, pii_type, end in sorted(spans)]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(10)
    parts = [
        *"@._-+()07é😀x",
        *"a@b.c .. +1 00 255 256 1.2.3.4 4111111111111111 555-0143".split(),
    ]
    texts = ["".join(rng.choices([*parts, " ", " ", "\n"], k=30)) for _ in range(1500)]
    texts += [
        None,
        "",
        "0" * 40 + "1.1.1.1 99999999999.1.1.1",
        "é 1.1.1.1, a@b.cd; " * 700,
    ]
    rows = [(n, text, None, None, 0) for n, text in enumerate(texts)]
    report_df = jobs.personal_data(spark, write_corpus(tmp_path, documents=rows))
    results = collect_by_id(report_df)

    for doc_id, text in enumerate(texts):
        spans, row = find_reference_spans(text or ""), results[doc_id]
        expected = [f"{pii_type}:{start}:{end}" for pii_type, start, end in spans]
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected, text
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{pii_type}"] == sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_DETECTORS
        )
    assert all(
        sum(row[f"n_{pii_type}"] > 0 for row in results.values()) > 50
        for pii_type in REFERENCE_DETECTORS
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))


def test_classifier_detects_additional_spans_without_false_positives(spark, classifier):
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, prose(1, 200), None, None, ""]
    docs_df = with_conflicting_columns(create_texts_df(spark, texts), "pii", "span")
    redacted = collect_by_id(redact(docs_df, classifier))
    assert [redacted[n]["text"] for n in range(len(texts))] == [
        REDACTION_CASES.get(t, t) for t in texts
    ]
    assert redacted[0]["pii"] == redacted[0]["odd.name"] == "extra"
    (span,) = collect_by_id(find_personal_data(docs_df, classifier))[1]["pii"]
    assert (span["start"], span["end"], span["base"]) == (5, 19, False) and 0.5 < span[
        "score"
    ] < 1


def test_long_inputs_avoid_quadratic_time_and_stack_overflow(spark, classifier):
    long_texts = ["a" * 300_000 + "@", "1" * 300_000, "1 " * 100_000, "Ab " * 100_000]
    long_texts.append("+1" + "(" * 100_000)
    redacted = collect_by_id(
        redact(create_texts_df(spark, [*long_texts, "é a@b.cd," * 20_000]), classifier)
    )
    assert all(
        redacted[doc_id]["text"] == text for doc_id, text in enumerate(long_texts)
    )
    assert redacted[len(long_texts)]["text"] == "é [EMAIL]," * 20_000


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.6, 0.9])
    base_rates = np.array([0.2, 0.7])
    pii_types = rng.integers(0, 2, 40_000)
    true_labels = np.where(rng.random(40_000) < base_rates[pii_types], 1, -1)[:, None]
    votes = np.where(rng.random((40_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(
        np.column_stack([pii_types, votes]), axis=0, return_counts=True
    )
    estimates = estimate_reliabilities(
        np.eye(2)[patterns[:, 0]], patterns[:, 1:], counts
    )
    assert np.concatenate(estimates) == pytest.approx(
        [*reliabilities, *base_rates], abs=0.02
    )


def test_empty_corpus_falls_back_to_priors(spark):
    untrained_classifier = train_span_classifier(create_texts_df(spark, []))
    assert set(untrained_classifier.reliabilities.values()) == {0.85}
    assert (
        find_personal_data(create_texts_df(spark, []), untrained_classifier).collect()
        == []
    )
    redacted_df = redact(
        create_texts_df(spark, ["Call (202) 555-0143"]), untrained_classifier
    )
    assert redacted_df.first().text == "Call [PHONE]"
