"""Test anchor-based PII detection against reference regexes. All addresses and numbers are synthetic."""

import re
from hashlib import sha256

import pytest

from larkhouse.llm.personal_data import (
    STANDALONE_RECOGNISERS,
    PersonalDataScanner,
    find_personal_data,
    redact_personal_data,
)
from larkhouse.llm.queries import personal_data_spans
from tests.llm.corpus import LONG_TEXT, texts_to_df, random_texts, stored_rows
from tests.support import collect_sorted_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        13 <= len(extract_digits(match)) <= 19
        and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_anchor_expansion_matches_full_regex_scan():
    fragments = ["a", "Z", "İ", "😀", "@", ".", ".", "-", " ", "+", "(", "x.org"]
    fragments += ["0", "1.", "25", "256", "0007", "4111 1111 "]
    scanner = PersonalDataScanner(STANDALONE_RECOGNISERS)
    seen_kinds = set()
    for text in random_texts(fragments, 20_000):
        assert scanner.spans(text.encode()) == find_expected_spans(text), text
        seen_kinds.update(kind for kind, *_ in find_expected_spans(text))
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    ("text", "kind", "item"),
    [
        (
            "Write to Jo.Doe [at] mail [dot] example.",
            "disguised_email",
            "Jo.Doe [at] mail [dot] example",
        ),
        ("from 2001:DB8::8a2e:7334 at noon", "ipv6", "2001:DB8::8a2e:7334"),
        (
            "They live at 221b Old Mill Road, upstairs",
            "street_address",
            "221b Old Mill Road",
        ),
        ("Phone: (030) 555-0199.", "national_phone", "(030) 555-0199"),
        ("call tel:5550100123 now", "national_phone", "5550100123"),
        (
            "IBAN: DE89 3704 0044 0532 0130 00 by Monday",
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("my SSN is 123-45-6789.", "social_security", "123-45-6789"),
        ("Account no. AB1234567, thanks", "account", "AB1234567"),
        ("see ftp://jo:hunter2@intranet/files", "url_account", "jo:hunter2"),
        ("ask (@jo_doe) first", "handle", "@jo_doe"),
    ],
)
def test_detects_pii_from_context_or_format(text, kind, item):
    assert [
        (span_kind, text[start:end])
        for span_kind, start, end in PersonalDataScanner().spans(text.encode())
    ] == [(kind, item)]


@pytest.mark.parametrize(
    "text",
    [
        "IBAN: DE89 3704 0044 0532 0130 01",
        "SSN 000-12-3456, a xylophone 5550100123, and an account of 1984",
        "At 12:30:45:10 use std::vector, version 1.2.3 or 1.2.3.999",
        "in 1990 the main road, 3 High Streets on, @ noon, a@b",
    ],
)
def test_near_matches_produce_no_false_positives(text):
    assert PersonalDataScanner().spans(text.encode()) == []


@pytest.mark.parametrize(
    "piece",
    ["1", "a@", "1.", "+1", ":", "://", "f", "[at] ", "iban ", " road", "phone 1"],
)
def test_detects_email_after_many_repeated_anchors(piece):
    text = piece * 50_000 + "\njo@mail.example"
    assert ("email", len(text) - 15, len(text)) in PersonalDataScanner().spans(
        text.encode()
    )


def test_span_offsets_use_code_points_including_in_long_text(spark):
    spans_df = find_personal_data(
        texts_to_df(spark, [None, "", "😀 10.0.0.1", f"{LONG_TEXT} jo@mail.example"])
    )
    long_text_spans = [
        {"kind": "email", "start": len(LONG_TEXT) + 1, "end": len(LONG_TEXT) + 16}
    ]
    spans = spans_df.orderBy("doc_id").toArrow()["spans"].to_pylist()
    assert spans == [[], [], [{"kind": "ip", "start": 2, "end": 10}], long_text_spans]


def test_overlapping_spans_are_redacted_once(spark):
    docs_df = texts_to_df(spark, ["Été: root@10.0.0.1, +49 30 5550 1999!", None])
    assert collect_sorted_rows(
        redact_personal_data(docs_df).select("doc_id", "text")
    ) == [(0, "Été: <email>, <phone>!"), (1, "")]


def test_pii_report_matches_reference_on_sample(spark, sample):
    def build_expected_row(doc_id, text, *_):
        spans = find_expected_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert collect_sorted_rows(
        personal_data_spans(spark, sample)
    ) == collect_sorted_rows(build_expected_row(*row) for row in stored_rows(sample))
