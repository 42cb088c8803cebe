"""Tests for credential linking. All keys, passwords and hosts here are synthetic."""

import re
from hashlib import sha256

from larkhouse.llm.credentials import find_secrets, list_parts
from larkhouse.llm.queries import secret_spans
from tests.llm.corpus import (
    LONG_TEXT,
    make_document,
    make_docs_df,
    texts_to_df,
    random_texts,
    stored_rows,
)
from tests.support import collect_sorted_rows

ACCESS_ID = "AKIA" + "MADEUP0FOR0TESTS"
RANDOM_WORD = "q7Zp2Lm9Xc4Vb8Nt1Rw6Ky3Hd5Gj0Fs"

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def searched(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_credential_spans(spark, texts, **settings):
    rows = (
        find_secrets(texts_to_df(spark, texts), **settings).orderBy("doc_id").collect()
    )
    return [[(span.kind, span.start, span.end) for span in row.spans] for row in rows]


def test_reports_weak_parts_only_near_a_complementary_part(spark):
    cases = {
        f"{ACCESS_ID} {RANDOM_WORD}": ["access", "random_word"],
        "user=jo\npwd=abc\nhost=db.example": ["user", "loose_assign", "host"],
        "postgres://jo:abc@db.example:5432/main": [
            "url_user",
            "url_password",
            "url_host",
        ],
        f"login: jo, Token = '{RANDOM_WORD}'": ["user", "assign"],
        f"the checksum is {RANDOM_WORD}": [],
        "user=jo host=db.example": [],
        f"see https://files.example/d/{RANDOM_WORD}": [],
        f"{ACCESS_ID}\n \n{RANDOM_WORD}": ["access"],
        "[one]\nuser=jo\n[two]\npwd=abc\n": [],
        f"{ACCESS_ID}{' ' * 300}{RANDOM_WORD}": ["access", "random_word"],
        f"{ACCESS_ID}{' ' * 301}{RANDOM_WORD}": ["access"],
        f"{LONG_TEXT} uid=jo;pwd=abc": ["user", "loose_assign"],
        "": [],
        None: [],
    }
    assert [
        [kind for kind, *_ in spans] for spans in collect_credential_spans(spark, cases)
    ] == list(cases.values())


def test_interval_join_matches_brute_force_and_keeps_all_strong_parts(spark):
    fragments = [
        "user=jo ",
        "pwd=abc ",
        "host=db ",
        RANDOM_WORD,
        ACCESS_ID,
        "AKIA",
        "0123456789ab",
        "\n\n",
        " " * 9,
        "😀",
    ]
    fragments += ["TOKEN", "toKen", "api_key", "' : '", "=", "abc"]
    texts = random_texts(fragments, 400)
    max_distance = 12

    def find_spans_brute_force(text):
        parts = list_parts(text.encode())
        return [
            (kind, start, end)
            for start, _, end, kind, role, is_weak, scope in parts
            if not is_weak
            or any(
                other[6] == scope
                and (other[4] == "secret") != (role == "secret")
                and max(other[0] - end, start - other[2]) <= max_distance
                for other in parts
            )
        ]

    actual = collect_credential_spans(spark, texts, reach=max_distance)
    assert actual == list(map(find_spans_brute_force, texts))
    assert [
        [span for span in spans if span[0] in PATTERNS] for spans in actual
    ] == list(map(searched, texts))


def test_does_not_link_across_rows_with_duplicate_or_null_ids(spark):
    rows = [
        make_document(doc_id, text)
        for doc_id in (1, None)
        for text in ("user=jo", "pwd=abc", "pwd=abc")
    ]
    assert [row.spans for row in find_secrets(make_docs_df(spark, rows)).collect()] == [
        []
    ] * 6


def test_sample_report_matches_regex_reference(spark, sample):
    def build_expected_row(doc_id, text, *_):
        spans = searched(text)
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

    assert collect_sorted_rows(secret_spans(spark, sample)) == collect_sorted_rows(
        build_expected_row(*row) for row in stored_rows(sample)
    )
