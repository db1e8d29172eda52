"""Labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain."""

from __future__ import annotations

import re
from typing import NamedTuple

from reviewsurge.llm.pii_candidates import KINDS, Candidate, extract_digits

CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 4

# Conventional formats for each kind of PII.
FORMAT_PATTERNS = {
    "email": r"[a-z0-9._+-]{1,64}@[a-z0-9.-]{1,250}\.[a-z]{2,12}",
    "ip": r"[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}",
    "card": r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5}",
    "phone": r"\+[0-9]{1,3} \(?[0-9]{1,4}\)?([ -][0-9]{2,4}){2,4}",
    "local_phone": r"\([2-9][0-9]{2}\) ?[2-9][0-9]{2}-[0-9]{4}|([2-9][0-9]{2}-){2}[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}( [A-Z0-9]{1,4})+",
    "spelt_email": r"[\w.]{1,64} ?\[at\].{1,250}",
}

# Prefix gazetteers: card issuers, calling codes, IBAN country codes and given names.
KNOWN_PREFIXES = {
    "card": "34 37 4 51 52 53 54 55 6011 65".split(),
    "phone": "+1 +7 +31 +32 +33 +34 +39 +41 +43 +44 +49 +52 +55 +61 +81 +86 +91".split(),
    "iban": "at be ch de dk es fi fr gb ie it lu nl no pl pt se".split(),
    "name": [f"{name} " for name in """
            ahmed alice ana andrew anna antonio barbara carlos carmen charles daniel david elena
            elizabeth emily emma fatima george hans james jane jean jennifer john jose josé joseph
            juan julia laura linda luis maria marie maría mary michael mohammed olga patricia paul
            peter pierre richard robert sarah sophie susan thomas ursula william
        """.split()],
}

# Suffix gazetteers, matched on the last word: top-level domains, street types and family names.
TOP_LEVEL_DOMAINS = set("com de edu es eu fr gov io net org uk".split())
KNOWN_SUFFIXES = {
    "email": TOP_LEVEL_DOMAINS,
    "spelt_email": TOP_LEVEL_DOMAINS,
    "street": set(
        "ave avenue blvd boulevard court drive lane place rd road st street way".split()
    ),
    "name": set("""
        bernard brown chen davis dubois fernández fischer garcia garcía gonzález johnson jones khan
        kim lopez lópez martin martínez meyer miller moreau müller nguyen patel rodríguez rossi
        schmidt schneider silva singh smith taylor wang weber williams wilson
        """.split()),
}

# Words indicating that a capitalised phrase is not a person's name.
NON_PERSONAL_WORDS = set("""
    airport bank church college commons company creative foundation general hospital inc institute
    licence license ltd museum national public school software the this united university
    """.split())

# Context keywords for each kind of PII, and negative keywords that indicate a non-personal number.
EMAIL_KEYWORDS = set("contact email mail mailto reach write".split())
PHONE_KEYWORDS = set(
    "call cell fax mobile phone tel telefon telephone téléphone teléfono".split()
)
HOST_KEYWORDS = set("address client host ip login".split())
CONTEXT_KEYWORDS = {
    "email": EMAIL_KEYWORDS,
    "ip": HOST_KEYWORDS,
    "card": set(
        "amex card carte credit debit kreditkarte mastercard tarjeta visa".split()
    ),
    "phone": PHONE_KEYWORDS,
    "local_phone": PHONE_KEYWORDS,
    "ssn": set("security social ssn".split()),
    "iban": set("account iban konto transfer".split()),
    "ipv6": HOST_KEYWORDS,
    "spelt_email": EMAIL_KEYWORDS,
    "birth_date": set("birth birthday born dob geboren nacida nacido née".split()),
    "street": set("address deliver live lives resides ship".split()),
    "name": set(
        "dear dr frau herr madame mme monsieur mr mrs ms name named prof señor".split()
    ),
}
NEGATIVE_KEYWORDS = set(
    "build invoice isbn order release serial sku ticket tracking version".split()
)

FEATURE_LEVELS = 4
N_FEATURES = len(KINDS) + 3 * FEATURE_LEVELS


class Evidence(NamedTuple):
    """Labeler input: a candidate's text, the preceding words and the adjacent characters."""

    kind: str
    valid: bool | None
    span: str
    words: list[str]
    context: list[str]
    neighbours: str

    @classmethod
    def around(cls, candidate: Candidate, text: str) -> Evidence:
        """Extract a candidate's context. A span with no word characters counts as one word."""
        kind, start, end, valid, _ = candidate
        span = text[start:end]
        before = text[max(0, start - CONTEXT_CHARACTERS) : start]
        words, context = (re.findall(r"\w+", part.lower()) for part in (span, before))
        adjacent_chars = before[-1:] + text[end : end + 1]
        return cls(
            kind, valid, span, words or [span], context[-CONTEXT_WORDS:], adjacent_chars
        )


def format_check(seen: Evidence) -> int:
    """Regex: vote 1 if the span passes its range or checksum validation, or -1 if it fails."""
    return {True: 1, False: -1, None: 0}[seen.valid]


def usual_layout(seen: Evidence) -> int:
    """Regex: vote 1 if the span matches the conventional format for its kind."""
    return int(
        seen.kind in FORMAT_PATTERNS
        and bool(re.fullmatch(FORMAT_PATTERNS[seen.kind], seen.span))
    )


def inside_word(seen: Evidence) -> int:
    """Regex: vote -1 if the span is adjacent to a word character."""
    return -int(bool(re.search(r"\w", seen.neighbours)))


def known_opening(seen: Evidence) -> int:
    """Gazetteer: vote 1 if the span starts with a known issuer, country code or given name."""
    return int(seen.span.lower().startswith(tuple(KNOWN_PREFIXES.get(seen.kind, ()))))


def known_ending(seen: Evidence) -> int:
    """Gazetteer: vote 1 if the span ends with a known TLD, street type or family name."""
    return int(seen.words[-1] in KNOWN_SUFFIXES.get(seen.kind, ()))


def impersonal_word(seen: Evidence) -> int:
    """Gazetteer: vote -1 if a candidate name contains a non-personal word."""
    return -int(seen.kind == "name" and not NON_PERSONAL_WORDS.isdisjoint(seen.words))


def announced(seen: Evidence) -> int:
    """Context: vote 1 if the preceding words include a keyword for this kind of PII."""
    return int(not CONTEXT_KEYWORDS[seen.kind].isdisjoint(seen.context))


def explained_away(seen: Evidence) -> int:
    """Context: vote -1 if the preceding words include a negative keyword."""
    return -int(not NEGATIVE_KEYWORDS.isdisjoint(seen.context))


LABELERS = (
    format_check,
    usual_layout,
    inside_word,
    known_opening,
    known_ending,
    impersonal_word,
    announced,
    explained_away,
)


def traits(seen: Evidence) -> list[int]:
    """Return one-hot indices (of ``N_FEATURES``) for kind, length, digit ratio and word count."""
    length = len(seen.span)
    buckets = (
        length // 8,
        FEATURE_LEVELS * len(extract_digits(seen.span)) // length,
        len(seen.words) - 1,
    )
    return [KINDS.index(seen.kind)] + [
        len(KINDS) + index * FEATURE_LEVELS + min(bucket, FEATURE_LEVELS - 1)
        for index, bucket in enumerate(buckets)
    ]
