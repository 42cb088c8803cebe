"""Finding personal data by anchor expansion.

One Aho-Corasick pass over a text finds every anchor: an at-sign, a digit, a URL scheme or a cue word. Only there does
a small parser run, which expands the anchor to the item's boundaries and validates it. Plain prose has few anchors,
so the cost hardly depends on the number of kinds.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from larkhouse.llm.texts import map_texts

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class Anchor(NamedTuple):
    """An anchor match in ``text``, the ``original`` with A-Z lower-cased. A span must not start before ``floor``."""

    text: str
    original: str
    start: int
    end: int
    floor: int

    def run_before(self, allowed_chars: str, end: int | None = None) -> int:
        """Return the start index of the run of allowed characters that ends at the anchor, or at ``end`` if given."""
        pos = self.start if end is None else end
        while pos > self.floor and self.text[pos - 1] in allowed_chars:
            pos -= 1
        return pos

    def value_after(self, pattern: re.Pattern) -> re.Match | None:
        """Match the value after a keyword, unless the keyword is a suffix of a longer word."""
        if self.start and self.text[self.start - 1].isalnum():
            return None
        return pattern.match(
            self.text, _KEYWORD_SEPARATOR.match(self.text, self.end).end()
        )


class CandidateSpan(NamedTuple):
    """The span of a candidate match. An invalid span still consumes its characters, so no part of it is reparsed."""

    start: int
    end: int
    valid: bool = True


class Recogniser(NamedTuple):
    """A kind of personal data, the lower-case strings that hint at it, and the parser to run at each of them."""

    kind: str
    anchors: Iterable[str]
    expand: Callable[[Anchor], CandidateSpan | None]


_EMAIL_LOCAL_CHARS = string.ascii_lowercase + string.digits + "._%+-"
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]++)++"
)
_THREE_OCTETS = re.compile(r"(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NATIONAL_NUMBER = re.compile(r"\(?[0-9][ ()./0-9-]+[0-9]")
_KEYWORD_SEPARATOR = re.compile(r"(?: (?:number|no\.?|nr\.?|id))?(?: is)?[ :#=.]{0,4}")
_IBAN = re.compile(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}")
_SOCIAL_SECURITY = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}\b"
)
_IDENTIFIER = re.compile(r"[a-z]{0,3}[0-9][a-z0-9-]{4,22}[0-9]\b")
_URL_USERINFO = re.compile(r"[^\s/?#@]++(?=@)")
_HANDLE = re.compile(r"(?<![^\s(])@[a-z_][a-z0-9_]{2,29}(?![\w@(]|\.\w)")
_IPV6 = re.compile(r"(?<![\w:])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){3,7}(?![\w:])")
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"(?<![\w.,+-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][^\W\d_]+){1,3}\Z"
)
_MAX_STREET_NAME_LENGTH = 60


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _parse_email(at: Anchor) -> CandidateSpan | None:
    start = at.run_before(_EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(at.text, at.end)
    return CandidateSpan(start, domain.end()) if domain and start < at.start else None


def _parse_obfuscated_email(at: Anchor) -> CandidateSpan | None:
    local_part_end = at.run_before(" ")
    start = at.run_before(_EMAIL_LOCAL_CHARS, local_part_end)
    domain = _OBFUSCATED_DOMAIN.match(at.text, at.end)
    return (
        CandidateSpan(start, domain.end())
        if domain and start < local_part_end
        else None
    )


def _parse_ipv4(at: Anchor) -> CandidateSpan | None:
    start = at.run_before(string.digits)
    suffix = _THREE_OCTETS.match(at.text, at.start)
    if not suffix or start == at.start:
        return None
    return CandidateSpan(
        start,
        suffix.end(),
        all(map(_is_octet, at.text[start : suffix.end()].split("."))),
    )


def _parse_ipv6(at: Anchor) -> CandidateSpan | None:
    match = _IPV6.match(at.text, at.run_before(string.hexdigits))
    try:
        return match and CandidateSpan(
            *match.span(), not ipaddress.IPv6Address(match[0]).is_unspecified
        )
    except ValueError:
        return CandidateSpan(*match.span(), valid=False)


def _parse_card_number(at: Anchor) -> CandidateSpan | None:
    match = _DIGIT_GROUPS.match(at.text, at.start)
    digits = match and _extract_digits(match[0])
    return match and CandidateSpan(
        *match.span(), 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_international_phone(at: Anchor) -> CandidateSpan | None:
    match = _INTERNATIONAL_NUMBER.match(at.text, at.start)
    return match and CandidateSpan(
        *match.span(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_national_phone(at: Anchor) -> CandidateSpan | None:
    match = at.value_after(_NATIONAL_NUMBER)
    return match and CandidateSpan(
        *match.span(), 7 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_iban(at: Anchor) -> CandidateSpan | None:
    """Return the longest prefix of complete groups with a valid checksum, as the regex may match trailing words."""
    match = at.value_after(_IBAN)
    candidate = match[0] if match else ""
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
            == 1
        ):
            return CandidateSpan(match.start(), match.start() + len(candidate))
        candidate = candidate.rpartition(" ")[0]
    return None


def _make_keyword_parser(
    pattern: re.Pattern,
) -> Callable[[Anchor], CandidateSpan | None]:
    return lambda at: (match := at.value_after(pattern)) and CandidateSpan(
        *match.span()
    )


def _parse_url_userinfo(at: Anchor) -> CandidateSpan | None:
    match = _URL_USERINFO.match(at.text, at.end)
    return match and CandidateSpan(*match.span())


def _parse_handle(at: Anchor) -> CandidateSpan | None:
    match = _HANDLE.match(at.text, at.start)
    return match and CandidateSpan(*match.span())


def _parse_street_address(at: Anchor) -> CandidateSpan | None:
    if (
        not at.original[at.start : at.end].istitle()
        or at.text[at.end : at.end + 1].isalnum()
    ):
        return None
    match = _HOUSE_NUMBER_AND_STREET.search(
        at.original, max(at.floor, at.start - _MAX_STREET_NAME_LENGTH), at.start
    )
    return match and CandidateSpan(match.start(), at.end)


# Kinds that can be identified by their format alone.
STANDALONE_RECOGNISERS = (
    Recogniser("email", ["@"], _parse_email),
    Recogniser("ip", [f".{digit}" for digit in string.digits], _parse_ipv4),
    Recogniser("card", string.digits, _parse_card_number),
    Recogniser(
        "phone", [f"+{digit}" for digit in string.digits], _parse_international_phone
    ),
)

# Kinds that need context: a URL scheme, a keyword or clear delimiters.
CONTEXTUAL_RECOGNISERS = (
    Recogniser("disguised_email", ["[at]", "(at)", "{at}"], _parse_obfuscated_email),
    Recogniser("ipv6", [":"], _parse_ipv6),
    Recogniser(
        "street_address",
        [" street", " avenue", " road", " boulevard", " lane"],
        _parse_street_address,
    ),
    Recogniser(
        "national_phone",
        ["tel:", "tel.", "phone", "telephone", "telefon", "mobile", "fax"],
        _parse_national_phone,
    ),
    Recogniser("iban", ["iban"], _parse_iban),
    Recogniser(
        "social_security",
        ["ssn", "social security"],
        _make_keyword_parser(_SOCIAL_SECURITY),
    ),
    Recogniser(
        "account",
        ["account", "acct", "passport", "customer"],
        _make_keyword_parser(_IDENTIFIER),
    ),
    Recogniser("url_account", ["://"], _parse_url_userinfo),
    Recogniser("handle", ["@"], _parse_handle),
)

RECOGNISERS = STANDALONE_RECOGNISERS + CONTEXTUAL_RECOGNISERS


class PersonalDataScanner:
    """Finds the spans of several kinds of personal data in one pass over a text."""

    def __init__(self, recognisers: Sequence[Recogniser] = RECOGNISERS) -> None:
        self._recognisers = recognisers
        self._automaton = ahocorasick.Automaton()
        for anchor in {
            anchor for recogniser in recognisers for anchor in recogniser.anchors
        }:
            recogniser_indices = [
                i
                for i, recogniser in enumerate(recognisers)
                if anchor in set(recogniser.anchors)
            ]
            self._automaton.add_word(anchor, (len(anchor), recogniser_indices))
        self._automaton.make_automaton()

    def spans(self, data: bytes) -> list[tuple[str, int, int]]:
        """Return the kind, start and end of each match, ordered by recogniser and then by start."""
        text = data.lower().decode(errors="replace")
        original = data.decode(errors="replace")
        matches = []
        consumed_until = [0] * len(self._recognisers)
        for last_pos, (length, recogniser_indices) in self._automaton.iter(text):
            start = last_pos + 1 - length
            for i in recogniser_indices:
                if start < consumed_until[i]:
                    continue
                if span := self._recognisers[i].expand(
                    Anchor(text, original, start, last_pos + 1, consumed_until[i])
                ):
                    consumed_until[i] = span.end
                    if span.valid:
                        matches.append((i, span.start, span.end))
        return [
            (self._recognisers[i].kind, start, end) for i, start, end in sorted(matches)
        ]

    def redacted(self, data: bytes) -> str:
        """Replace each span with a tag such as ``<email>``. Overlapping spans are merged under the first one's tag."""
        text = data.decode(errors="replace")
        parts = []
        cursor = 0
        for kind, start, end in sorted(
            self.spans(data), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]


def find_personal_data(
    docs: DataFrame, recognisers: Sequence[Recogniser] = RECOGNISERS
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end`` of each match, with offsets in code points.

    Spans of the same kind are leftmost and never overlap; different kinds may overlap. Null or empty text has no spans.
    Each row is scanned in full without a shuffle, regardless of id or length, so duplicate rows get the same spans and
    empty input returns no rows. An existing ``spans`` column is overwritten.
    """
    return docs.withColumn(
        "spans", map_texts(PersonalDataScanner(recognisers).spans, SPANS_TYPE)
    )


def redact_personal_data(
    docs: DataFrame, recognisers: Sequence[Recogniser] = RECOGNISERS
) -> DataFrame:
    """Replace each ``find_personal_data`` match in ``text`` with a tag for its kind. Null text becomes empty."""
    return docs.withColumn(
        "text", map_texts(PersonalDataScanner(recognisers).redacted, "string")
    )
