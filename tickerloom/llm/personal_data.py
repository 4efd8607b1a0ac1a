"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors for all PII types: at-signs, digits, URL schemes and keywords. A
type-specific parser then expands each anchor to the candidate's boundaries and validates it. Lookahead is limited to
a few groups and each type resumes where its last attempt ended, so runtime is linear in the text length. No shuffle
is required.
"""

import ipaddress
import re
import unicodedata
from collections.abc import Callable, Container, Iterator
from itertools import product
from string import ascii_letters, ascii_uppercase, digits, hexdigits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.frames import sanitize_text

Span = tuple[str, int, int]

# A parser takes the text, the anchor's start and end offsets, and the end offset of its previous attempt.
# It returns the candidate's start and end offsets, and whether the candidate is valid.
ParseResult = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], ParseResult]

_DIGITS = frozenset(digits)
_EMAIL_LOCAL_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN_LABEL_CHARS = frozenset(ascii_letters + digits + "-")
_PHONE_CHARS = frozenset(digits + " ().-")
_IPV6_CHARS = frozenset(hexdigits + ":")
_USER_INFO_CHARS = frozenset(ascii_letters + digits + "._~%!$&*+=:-")
_UPPER_ALNUM_CHARS = frozenset(ascii_uppercase + digits)
_ACCOUNT_CHARS = _UPPER_ALNUM_CHARS | {"-"}
_SECRET_CHARS = frozenset(ascii_letters + digits + "_-+/=.~!@#$%^&*")

# Digit group lengths of formatted card numbers, and the two-digit prefixes used by card issuers.
_CARD_LAYOUTS = [(4, 4, 4, 4, 3), (4, 4, 4, 4), (4, 6, 5), (4, 6, 4)]
_CARD_ISSUER_PREFIXES = range(22, 70)

# Text allowed between a keyword and its value, and before a street suffix.
_NUMBER_PREFIX_PATTERN = re.compile(
    r"\.?(?: (?:number|no\.?|nr\.?|id))?(?: is)?[ :=#]{1,4}", re.IGNORECASE
)
_ASSIGNMENT_PATTERN = re.compile(r"""["']? {0,3}[=:] {0,3}["']?""")
_STREET_PREFIX_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][a-z]+|[0-9]{1,3}(?:st|nd|rd|th))){1,3}\Z"
)


def _scan_right(text: str, at: int, allowed: Container) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _scan_left(text: str, at: int, allowed: Container, floor: int) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _read_delimited_parts(
    text: str, at: int, allowed: Container, delimiters: str, most: int | None = None
) -> tuple[list[str], int]:
    """Read runs of allowed characters separated by single delimiters. Return the parts and the last one's end offset."""
    parts, end = [], at
    while len(parts) != most and (part_end := _scan_right(text, at, allowed)) > at:
        parts.append(text[at:part_end])
        end, at = part_end, part_end + 1
        if part_end == len(text) or text[part_end] not in delimiters:
            break
    return parts, end


def _count_digits(value: str) -> int:
    return sum(map(value.count, digits))


def _is_inside_word(text: str, start: int, end: int) -> bool:
    return text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _scan_left(text, at, _EMAIL_LOCAL_CHARS, floor)
    labels, end = _read_delimited_parts(text, after, _DOMAIN_LABEL_CHARS, ".")
    return (start, end, True) if start < at and len(labels) > 1 else (at, after, False)


class _UnicodeCharSet:
    """The given ASCII characters, plus non-ASCII letters, marks and digits of the same width as a reference character.

    East Asian text has no spaces around a Latin address, so a change in character width is treated as a word boundary.
    """

    def __init__(self, ascii_chars: frozenset, reference_char: str):
        self._plain, self._wide = ascii_chars, bool(reference_char) and self._is_wide(
            reference_char
        )

    def __contains__(self, character: str) -> bool:
        if character.isascii():
            return character in self._plain
        return (
            unicodedata.category(character)[0] in "LMN"
            and self._is_wide(character) == self._wide
        )

    @staticmethod
    def _is_wide(character: str) -> bool:
        return unicodedata.east_asian_width(character) in ("W", "F")


def _parse_international_email(
    text: str, at: int, after: int, floor: int
) -> ParseResult:
    start = _scan_left(
        text, at, _UnicodeCharSet(_EMAIL_LOCAL_CHARS, text[at - 1 : at]), floor
    )
    labels, end = _read_delimited_parts(
        text, after, _UnicodeCharSet(_DOMAIN_LABEL_CHARS, text[after : after + 1]), "."
    )
    return (
        (start, end, not text[start:end].isascii())
        if start < at and len(labels) > 1
        else (at, after, False)
    )


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> ParseResult:
    octets, end = _read_delimited_parts(text, at, _DIGITS, ".", most=4)
    return (
        at,
        end,
        len(octets) == 4
        and all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, at: int, after: int, floor: int) -> ParseResult:
    groups, end = _read_delimited_parts(text, at, _DIGITS, " -")
    number = "".join(groups)
    return at, end, 13 <= len(number) <= 19 and _passes_luhn(number)


def _parse_embedded_card(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a card number whose adjacent digits, such as an expiry date, make the full run fail validation."""
    groups, _ = _read_delimited_parts(text, at, _DIGITS, " -", most=5)
    lengths = tuple(map(len, groups))
    group_counts = [
        len(layout) for layout in _CARD_LAYOUTS if lengths[: len(layout)] == layout
    ]
    for n_groups in (
        group_counts
        if group_counts and int(groups[0][:2]) in _CARD_ISSUER_PREFIXES
        else [1]
    ):
        if 13 <= len(number := "".join(groups[:n_groups])) <= 19 and _passes_luhn(
            number
        ):
            return at, at + len(number) + n_groups - 1, True
    return at, at + lengths[0], False


def _parse_ssn(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a US Social Security number, rejecting all-zero groups and area numbers that are never issued."""
    groups, end = _read_delimited_parts(text, at, _DIGITS, "-")
    is_valid = (
        tuple(map(len, groups)) == (3, 2, 4)
        and all(map(int, groups))
        and groups[0] != "666"
        and groups[0] < "900"
    )
    return at, end, is_valid and not _is_inside_word(text, at, end)


def _read_phone_chars(text: str, at: int) -> str:
    return text[at : _scan_right(text, at, _PHONE_CHARS)].rstrip(" ().-")


def _parse_phone(text: str, at: int, after: int, floor: int) -> ParseResult:
    number = _read_phone_chars(text, after)
    return (
        at,
        after + len(number),
        number[:1] in _DIGITS and 9 <= _count_digits(number) <= 15,
    )


def _parse_embedded_phone(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an international phone number followed by other digits, truncating at the last space that keeps it valid."""
    end, n_digits = at, 0
    for group in _read_phone_chars(text, after).split(" "):
        if n_digits + _count_digits(group) > 15:
            break
        end = end + 1 + len(group)
        n_digits = n_digits + _count_digits(group)
    number = text[after:end].rstrip(" ().-")
    return at, after + len(number), number[:1] in _DIGITS and n_digits >= 9


def _parse_national_phone(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a North American number with no country code: (NNN) NNN-NNNN, or three hyphen- or dot-separated groups."""
    groups, end = _read_delimited_parts(text, at, _DIGITS, "-.")
    start = at
    if len(groups) == 1 and text[at - 1 : at] == "(" and text.startswith(")", end):
        local_groups, local_end = _read_delimited_parts(
            text, end + 1 + text.startswith(" ", end + 1), _DIGITS, "-."
        )
        if len(local_groups) == 2:
            start = at - 1
            end = local_end
            groups = groups + local_groups
    is_valid = tuple(map(len, groups)) == (3, 3, 4) and groups[0] >= "200"
    return start, end, is_valid and not _is_inside_word(text, start, end)


def _parse_local_phone(text: str, at: int, after: int, floor: int) -> ParseResult:
    number = _read_phone_chars(text, after)
    end = after + len(number)
    return (
        end - len(number.lstrip()),
        end,
        7 <= _count_digits(number) <= 15 and not _is_inside_word(text, at, end),
    )


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _scan_left(text, at, _IPV6_CHARS, floor)
    end = _scan_right(text, after, _IPV6_CHARS)
    candidate = text[start:end]
    if (
        candidate.count(":") < 2
        or _count_digits(candidate) < 3
        or _is_inside_word(text, start, end)
    ):
        return start, end, False
    try:
        return start, end, not ipaddress.IPv6Address(candidate).is_reserved
    except ValueError:
        return start, end, False


def _parse_street_address(text: str, at: int, after: int, floor: int) -> ParseResult:
    prefix = _STREET_PREFIX_PATTERN.search(text, max(floor, at - 80), at)
    return (
        (prefix.start(), after, not text[after : after + 1].isalnum())
        if prefix
        else (at, after, False)
    )


def _parse_url_credentials(text: str, at: int, after: int, floor: int) -> ParseResult:
    end = _scan_right(text, after, _USER_INFO_CHARS)
    return after, end, end > after and text.startswith("@", end)


def _parse_iban(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an IBAN, unspaced or in groups of four. The anchor is the country code's last letter and the check digits."""
    start = at - 1
    if (
        start >= floor
        and text[start].isalpha()
        and not text[max(start - 1, 0) : start].isalnum()
    ):
        groups, end = _read_delimited_parts(
            text, start, _UPPER_ALNUM_CHARS, " ", most=9
        )
        while groups:
            iban = "".join(groups)
            if 15 <= len(iban) <= 34 and all(len(group) == 4 for group in groups[:-1]):
                if (
                    int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
                    % 97
                    == 1
                ):
                    return start, end, True
            end -= len(groups.pop()) + 1
    return at, _scan_right(text, at, _UPPER_ALNUM_CHARS), False


def _parse_account_number(text: str, at: int, after: int, floor: int) -> ParseResult:
    if not (prefix := _NUMBER_PREFIX_PATTERN.match(text, after)):
        return at, after, False
    number = text[
        prefix.end() : _scan_right(text, prefix.end(), _ACCOUNT_CHARS)
    ].rstrip("-")
    end = prefix.end() + len(number)
    return (
        prefix.end(),
        end,
        6 <= _count_digits(number) <= 20 and not _is_inside_word(text, at, end),
    )


def _parse_secret(text: str, at: int, after: int, floor: int) -> ParseResult:
    if not (prefix := _ASSIGNMENT_PATTERN.match(text, after)):
        return at, after, False
    value = text[prefix.end() : _scan_right(text, prefix.end(), _SECRET_CHARS)].rstrip(
        "."
    )
    return (
        prefix.end(),
        prefix.end() + len(value),
        len(value) >= 8 and 0 < _count_digits(value) < len(value),
    )


def _generate_anchors(*char_sets: str) -> list[str]:
    """Build anchors from the Cartesian product of per-position character sets, so most parsers skip short numbers."""
    return list(map("".join, product(*char_sets)))


# Parser and anchors for each PII type, in span output order. Keywords also match in title case and upper case.
PII_DETECTORS: dict[str, tuple[Parser, list[str]]] = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ipv4, list(digits)),
    "card": (_parse_card, list(digits)),
    "phone": (_parse_phone, ["+"]),
    "account": (
        _parse_account_number,
        ["account", "acct", "passport", "routing", "ssn", "social security"],
    ),
    "card_in_run": (
        _parse_embedded_card,
        _generate_anchors(digits, digits, digits, digits),
    ),
    "email_international": (_parse_international_email, ["@"]),
    "iban": (_parse_iban, _generate_anchors(ascii_uppercase, digits, digits)),
    "ipv6": (_parse_ipv6, [":"]),
    "login": (_parse_url_credentials, ["://"]),
    "phone_in_run": (_parse_embedded_phone, ["+"]),
    "phone_national": (
        _parse_national_phone,
        _generate_anchors(digits, digits, digits, "-.)"),
    ),
    "secret": (
        _parse_secret,
        ["token", "password", "passwd", "secret", "api_key", "apikey", "access_key"],
    ),
    "ssn": (_parse_ssn, _generate_anchors(digits, digits, digits, "-")),
    "street": (
        _parse_street_address,
        [" street", " avenue", " road", " lane", " boulevard", " drive"],
    ),
    "tel": (
        _parse_local_phone,
        ["tel:", "sms:", "fax:", "phone:", "telephone:", "mobile:"],
    ),
}

# Spans of these types are always reported. Spans of other types are skipped if an earlier match covers them.
BASE_PII_TYPES = ["email", "ip", "card", "phone"]


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and candidate PII types."""
    automaton = ahocorasick.Automaton()
    for pii_type, (_, anchors) in PII_DETECTORS.items():
        for anchor in {
            variant
            for base in anchors
            for variant in (base, base.title(), base.capitalize(), base.upper())
        }:
            _, existing_types = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*existing_types, pii_type)))
    automaton.make_automaton()
    return automaton


def find_pii_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Return (kind, start, end) for each valid match, ordered by type and start. Spans of the same type never overlap."""
    spans_by_type = {pii_type: [] for pii_type in PII_DETECTORS}
    resume_at = dict.fromkeys(PII_DETECTORS, 0)
    for last_index, (length, pii_types) in automaton.iter(text):
        for pii_type in pii_types:
            if (at := last_index + 1 - length) >= resume_at[pii_type]:
                start, resume_at[pii_type], is_valid = PII_DETECTORS[pii_type][0](
                    text, at, last_index + 1, resume_at[pii_type]
                )
                if is_valid and (
                    pii_type in BASE_PII_TYPES
                    or not _is_covered(spans_by_type, start, resume_at[pii_type])
                ):
                    spans_by_type[pii_type].append(
                        (pii_type, start, resume_at[pii_type])
                    )
    return [span for spans in spans_by_type.values() for span in spans]


def _is_covered(spans_by_type: dict[str, list[Span]], start: int, end: int) -> bool:
    return any(
        left <= start and end <= right
        for spans in spans_by_type.values()
        for _, left, right in spans[-1:]
    )


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with its type prefix, e.g. ``[CARD]``. Overlapping spans merge under the first one's label."""
    parts, cursor = [], 0
    for pii_type, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.partition('_')[0].upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Detect PII and return ``doc_id`` and ``spans``, an array of (kind, start, end), for each input row.

    Offsets are in code points, end exclusive. Base types use leftmost matching, and substrings of a candidate that
    fails validation are not retried. A card or phone number that fails only because of adjacent digits is reported
    as 'card_in_run' or 'phone_in_run'.

    Null or empty text yields no spans. Each row is scanned independently and in full. IDs are passed through, so
    null IDs and duplicate rows are preserved. Extra columns are ignored, and empty input returns no rows.
    """
    arrow_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    )

    @F.arrow_udf("ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>")
    def find_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_anchor_automaton()
        for texts in batches:
            yield pa.array(
                [find_pii_spans(text.as_py(), automaton) for text in texts], arrow_type
            )

    return docs.select("doc_id", find_pii_udf(sanitize_text()).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace all PII that ``find_personal_data`` detects in ``text`` with ``[KIND]`` placeholders.

    Null or empty text is unchanged, and long text is scanned in full. Rows are masked independently, so duplicates
    are preserved. IDs and extra columns are passed through, and empty input returns no rows.
    """

    @F.arrow_udf("STRING")
    def mask_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_anchor_automaton()

        def mask_or_none(text: str) -> str | None:
            return (
                mask_spans(text, spans)
                if (spans := find_pii_spans(text, automaton))
                else None
            )

        for texts in batches:
            yield pa.array([mask_or_none(text.as_py()) for text in texts], pa.string())

    return docs.withColumn("text", F.coalesce(mask_pii_udf(sanitize_text()), "text"))
