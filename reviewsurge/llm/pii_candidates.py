"""Extraction of candidate PII spans from text.

Every pattern runs in linear time. Lookbehinds prevent a pattern from retrying inside a run of
characters after failing at the start of that run, without changing its matches.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

_DIGIT = regex.compile(r"[0-9]")


class PiiPattern(NamedTuple):
    """A detection pattern for one kind of PII.

    ``is_valid`` is an optional format validator. Valid matches of a ``decisive`` pattern are PII
    regardless of context. ``needs`` is a prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    needs: str
    is_valid: Callable[[str], bool] | None = None
    decisive: bool = False


class Candidate(NamedTuple):
    """A match with code point offsets. ``valid`` is None if the pattern has no validator."""

    kind: str
    start: int
    end: int
    valid: bool | None
    certain: bool


def extract_digits(span: str) -> str:
    """Return the ASCII digits in a span."""
    return "".join(_DIGIT.findall(span))


def _is_ipv4_address(span: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in span.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(span: str) -> bool:
    digits = list(map(int, reversed(extract_digits(span))))
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv6_address(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return True


PII_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
        decisive=True,
    ),
    PiiPattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        _is_ipv4_address,
        decisive=True,
    ),
    PiiPattern(
        "card", r"[0-9](?:[ -]?[0-9]++)++", "[0-9]", _is_card_number, decisive=True
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
        decisive=True,
    ),
    PiiPattern(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        "[0-9]",
    ),
    PiiPattern(
        "ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", "[0-9]", _is_social_security_number
    ),
    PiiPattern(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        "[0-9]",
        _is_iban,
    ),
    PiiPattern(
        "ipv6", r"(?i)\b[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}\b", ":", _is_ipv6_address
    ),
    PiiPattern(
        "spelt_email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]at",
    ),
    PiiPattern(
        "birth_date",
        r"\b(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b",
        "[0-9]",
    ),
    PiiPattern("street", r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}", "[0-9]"),
    # Adjacent pairs of capitalised words overlap, so only the first word is consumed.
    PiiPattern("name", r"\p{Lu}\p{Ll}++ (?=(\p{Lu}\p{Ll}++))", r"\p{Ll} \p{Lu}\p{Ll}"),
)

KINDS = tuple(pii_pattern.kind for pii_pattern in PII_PATTERNS)
DECISIVE_KINDS = tuple(
    pii_pattern.kind for pii_pattern in PII_PATTERNS if pii_pattern.decisive
)

# Shorter matches that fail validation are ordinary numbers, so they are dropped before labeling.
MIN_AMBIGUOUS_LENGTH = 9


def candidates(text: str, pii_patterns: list[PiiPattern]) -> Iterator[Candidate]:
    """Yield all ``certain`` spans, plus any ambiguous spans not contained in one of them."""
    matches = []
    for pii_pattern in pii_patterns:
        for match in regex.finditer(pii_pattern.pattern, text):
            start = match.start()
            end = match.end(match.lastindex or 0)
            valid = pii_pattern.is_valid and pii_pattern.is_valid(text[start:end])
            if valid is not False or end - start >= MIN_AMBIGUOUS_LENGTH:
                matches.append(
                    Candidate(
                        pii_pattern.kind,
                        start,
                        end,
                        valid,
                        pii_pattern.decisive and valid,
                    )
                )

    max_certain_end = 0
    for candidate in sorted(matches, key=lambda span: (span.start, not span.certain)):
        if candidate.certain:
            max_certain_end = max(max_certain_end, candidate.end)
        if candidate.certain or candidate.end > max_certain_end:
            yield candidate
