"""PII detection: locate mentions of personal data in a text and resolve each to an entity.

The entity kinds are `email`, `phone`, `ipv4`, `ipv6`, `card`, `iban`, `ssn`, `given_name`, `family_name` and
`initial`. Each part of a name is a separate entity, so a part used on its own still refers to the same person.
"""

import ipaddress
import itertools
import string
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import regex

from tilekin.llm import names
from tilekin.llm.names import NamePart

# Country calling codes with one or two digits. All others have three.
SHORT_COUNTRY_CODES = """
    1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66
    81 82 84 86 90 91 92 93 94 95 98
""".split()
# The prefix dialled only for domestic calls, as written in international numbers.
TRUNK_PREFIX = "(0)"


class Mention(NamedTuple):
    """A PII span, in code points. Mentions with the same `value` are the same entity, regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


class PiiEvidence(NamedTuple):
    """A text's `identifiers` (which may overlap), capitalised `runs`, and the `people` named in those runs."""

    identifiers: list[Mention]
    runs: list[names.CapitalisedRun]
    people: list[list[NamePart]]


# A cheap prefilter that matches every text containing an identifier.
IDENTIFIER_PREFILTER = r"@|\d[\d .()-]{5,}\d|[A-Z]{2}\d\d|[0-9A-Fa-f]:[0-9A-Fa-f]*:"

_NOT_IN_NUMBER = r"(?<![\w+]|\d[.,-])"
_NUMBER_END = r"(?!\w|[.,-]\d)"
_IDENTIFIER_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ipv4": r"(?<!\w|\d\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.\d)",
    "ipv6": r"(?<![\w:])[0-9A-Fa-f]{4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
    "card": (
        rf"{_NOT_IN_NUMBER}[2-6][0-9]{{3}}"
        rf"(?:[0-9]{{9,15}}|(?:[ -][0-9]{{4}}){{3}}|[ -][0-9]{{6}}[ -][0-9]{{4,5}}){_NUMBER_END}"
    ),
    "ssn": rf"{_NOT_IN_NUMBER}(?!000|666|9)[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END}",
    "phone": (
        rf"(?:{_NOT_IN_NUMBER}|(?<![\w+])(?=[+(]))"
        r"(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        rf"|\+[1-9](?:[ .()-]{{0,2}}[0-9]){{7,14}}){_NUMBER_END}"
    ),
}
_MIN_IBAN_LENGTH = 15
_NORTH_AMERICAN_DIGITS = 10


def gather_evidence(
    text: str, with_identifiers: bool = True, with_names: bool = True
) -> PiiEvidence:
    """Extract the PII that can be detected from the text alone."""
    identifiers = list(_find_identifiers(text)) if with_identifiers else []
    email_words = (
        email_local_words(mention.value)
        for mention in identifiers
        if mention.kind == "email"
    )
    email_bigrams = {
        pair[::step]
        for words in email_words
        for pair in itertools.pairwise(words)
        for step in (1, -1)
    }
    runs = list(names.find_capitalised_runs(text)) if with_names else []
    return PiiEvidence(
        identifiers,
        runs,
        [
            person
            for run in runs
            for person in names.extract_person_names(run, email_bigrams)
        ],
    )


def find_mentions(
    text: str, known_parts: Iterable[NamePart] = (), **options: bool
) -> list[Mention]:
    """Return the non-overlapping PII mentions in a text, in order. `options` are passed to `gather_evidence`.

    If a word is part of a name in this text or is in `known_parts`, every capitalised occurrence is a mention.
    """
    candidates, _, people = gather_evidence(text, **options)
    parts = [*itertools.chain(*people), *known_parts]
    candidates += [
        Mention(part.start, part.start + 1, *part[:3])
        for part in parts
        if part.kind == "initial"
    ]
    parts_by_value = {
        part.value: part for part in reversed(parts) if part.kind != "initial"
    }
    for match in (
        regex.finditer(rf"\b{names.CAPITALISED_WORD_PATTERN}", text)
        if parts_by_value
        else ()
    ):
        if part := parts_by_value.get(match[0].lower()):
            candidates.append(Mention(*match.span(), *part[:3]))

    mentions = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def email_local_words(address: str) -> list[str]:
    """Return the words in the local part of an email address, with hyphenated words both whole and split."""
    local_part = address.rpartition("@")[0]
    return [
        *regex.findall(r"\p{L}+(?:-\p{L}+)*", local_part),
        *regex.findall(r"\p{L}+", local_part) * ("-" in local_part),
    ]


def country_code(number: str) -> str:
    """Return the country calling code of a canonical phone number, including the plus sign."""
    return next(
        (number[:end] for end in (2, 3) if number[1:end] in SHORT_COUNTRY_CODES),
        number[:4],
    )


def script_of(word: str) -> str:
    """Return the Unicode script name of a word's first character, such as `LATIN`."""
    return unicodedata.name(word[0], "").partition(" ")[0]


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    weighted = (
        int(digit) * weight
        for digit, weight in zip(reversed(digits), itertools.cycle((1, 2)))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_identifiers(text: str) -> Iterator[Mention]:
    for kind, pattern in _IDENTIFIER_PATTERNS.items():
        for match in regex.finditer(pattern, text):
            raw_value = match[0]
            # A short word after an IBAN can match as one of its groups, so drop trailing groups until it is valid.
            while (
                not (value := _canonicalize(kind, raw_value))
                and kind == "iban"
                and " " in raw_value
            ):
                raw_value = raw_value.rpartition(" ")[0]
            if value:
                yield Mention(
                    match.start(), match.start() + len(raw_value), kind, value
                )


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of an identifier, or None if it fails validation for its kind."""
    if kind == "email":
        return raw_value.lower()
    if kind == "iban":
        compact = raw_value.replace(" ", "")
        return (
            compact
            if len(compact) >= _MIN_IBAN_LENGTH and iban_remainder(compact) == 1
            else None
        )
    if kind == "ipv4":
        octets = [int(octet) for octet in raw_value.split(".")]
        return ".".join(map(str, octets)) if max(octets) < 256 else None
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(raw_value).compressed
        except ValueError:
            return None
    digits = "".join(
        char for char in raw_value.replace(TRUNK_PREFIX, "") if char in string.digits
    )
    if kind == "phone":
        return (
            f"+{digits}"
            if raw_value.startswith("+")
            else f"+1{digits[-_NORTH_AMERICAN_DIGITS:]}"
        )
    return None if kind == "card" and luhn_sum(digits) else digits
