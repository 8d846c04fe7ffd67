"""Generate a surrogate for a single entity and format it to match the original mention."""

import hashlib
import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Mapping, Sequence

import regex

from tilekin.llm.entities import (
    TRUNK_PREFIX,
    country_code,
    iban_remainder,
    luhn_sum,
    script_of,
)
from tilekin.llm.names import GIVEN_NAMES

# For synthetic names: each script's consonants and vowels, and the suffixes that indicate gender.
SCRIPT_ALPHABETS = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρστ", "αειου"),
}
GIVEN_NAME_ENDINGS = {
    "LATIN": {"female": "na", "male": "ro", "neutral": "ren"},
    "CYRILLIC": {"female": "на", "male": "мир", "neutral": "ша"},
    "GREEK": {"female": "νη", "male": "νος", "neutral": "ρι"},
}
FAMILY_NAME_ENDINGS = (
    "ская ский ова ева ина ов ев ин ová ska ski dóttir son ου ος ης".split()
)

# Domains reserved for use in examples.
_EXAMPLE_DOMAINS = ("example.com", "example.net", "example.org")

_LISTED_NAME_ATTEMPTS = 2
# After this many collisions, an email or IP address may change width as long as it remains valid.
_SAME_WIDTH_ATTEMPTS = 6


class _KeyedRandom:
    """Deterministic pseudorandom generator seeded by a key and a message. Its output reveals neither."""

    def __init__(self, key: bytes, *message: object) -> None:
        self._seed = hmac.digest(key, repr(message).encode(), "sha256")
        self._throws = 0

    def pick(self, options: Sequence):
        self._throws += 1
        digest = hashlib.blake2b(
            self._throws.to_bytes(8), key=self._seed, digest_size=8
        ).digest()
        return options[int.from_bytes(digest) % len(options)]

    def like(self, text: str) -> str:
        """Replace digits with random digits, and letters with random letters of the same script and case."""
        return "".join(map(self._sign_like, text))

    def _sign_like(self, char: str) -> str:
        if char in string.digits:
            return self.pick(string.digits)
        if not char.isalpha():
            return char
        consonants, vowels = _get_script_alphabet(char)
        letter = self.pick(vowels if char.lower() in vowels else consonants)
        return letter.upper() if char.isupper() else letter


def draw(
    key: bytes,
    kind: str,
    value: str,
    gender: str | None = None,
    attempt: int = 0,
    name_surrogates: Mapping[str, str] | None = None,
) -> str:
    """Generate a valid surrogate of the given kind in canonical form. Each `attempt` gives a new candidate.

    Names within an email address are replaced using `name_surrogates`.
    """
    rng = _KeyedRandom(key, kind, value, attempt)
    allow_any_width = attempt >= _SAME_WIDTH_ATTEMPTS
    match kind:
        case "email":
            username, _, host = value.rpartition("@")
            host_rng = (
                rng if attempt and name_surrogates else _KeyedRandom(key, "host", host)
            )
            labels = host.split(".")
            surrogate_host = ".".join(
                [*map(host_rng.like, labels[:-2]), host_rng.pick(_EXAMPLE_DOMAINS)]
            )
            suffix_length = (
                attempt // 2 if name_surrogates else attempt // _SAME_WIDTH_ATTEMPTS
            )
            return f"{_generate_username(rng, username, name_surrogates or {})}{rng.like('0' * suffix_length)}@{surrogate_host}"
        case "phone":
            country = country_code(value)
            digits = list(rng.like(value.removeprefix(country)))
            for group_start in range(0, len(digits) - 4, 3)[:2]:
                digits[group_start] = rng.pick("23456789")
            return country + "".join(digits)
        case "ssn":
            area = rng.pick([*range(1, 666), *range(667, 900)])
            return (
                f"{area:03}{rng.pick(range(1, 100)):02}{rng.pick(range(1, 10_000)):04}"
            )
        case "card":
            payload = value[0] + rng.like(value[1:-1])
            return payload + str(-luhn_sum(payload + "0") % 10)
        case "iban":
            country, account = value[:2], rng.like(value[4:])
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4":
            ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
            octet_ranges = (
                range(1, 256) if allow_any_width else ranges_by_width[len(octet)]
                for octet in value.split(".")
            )
            return ".".join(str(rng.pick(options)) for options in octet_ranges)
        case "ipv6":
            groups = (
                "0000" if allow_any_width and group else group
                for group in value.split(":")
            )
            random_groups = (
                "".join(rng.pick("123456789abcdef") for _ in group) for group in groups
            )
            return ipaddress.IPv6Address(":".join(random_groups)).compressed
        case "initial":
            return rng.pick(
                [letter for letter in _get_script_alphabet(value)[0] if letter != value]
                or "x"
            )
        case _:
            return _name(rng, kind, value, gender, attempt)


def format_surrogate(kind: str, mention: str, surrogate: str) -> str:
    """Format a surrogate with the case, spacing and punctuation of the mention it replaces."""
    if kind in ("phone", "ssn", "card", "iban"):
        # Fill from the right so that the country code is omitted if the mention had none.
        chars = list(surrogate)
        pattern = rf"(?r){regex.escape(TRUNK_PREFIX)}|\w"
        return regex.sub(
            pattern,
            lambda match: match[0] if len(match[0]) > 1 else chars.pop(),
            mention,
        )
    if mention.isupper():
        return surrogate.upper()
    if kind in ("given_name", "family_name"):
        return surrogate.title()
    uppercase_indices = {index for index, char in enumerate(mention) if char.isupper()}
    return "".join(
        char.upper() if index in uppercase_indices else char
        for index, char in enumerate(surrogate)
    )


def _generate_username(
    rng: _KeyedRandom, username: str, name_surrogates: Mapping[str, str]
) -> str:
    def replace_match(match: regex.Match) -> str:
        if match[0] in name_surrogates:
            return name_surrogates[match[0]]
        return "-".join(
            name_surrogates.get(word) or rng.like(word) for word in match[0].split("-")
        )

    replaced = regex.sub(r"\p{L}+(?:-\p{L}+)*|[0-9]+", replace_match, username)
    return (
        regex.sub(r"\p{M}", "", unicodedata.normalize("NFD", replaced))
        if username.isascii()
        else replaced
    )


def _name(
    rng: _KeyedRandom, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    script = script_of(value)
    if (
        kind == "given_name"
        and attempt < _LISTED_NAME_ATTEMPTS
        and (script, gender) in GIVEN_NAMES
    ):
        return "-".join(rng.pick(GIVEN_NAMES[script, gender]) for _ in value.split("-"))
    consonants, vowels = _get_script_alphabet(value)
    if kind == "given_name":
        ending = GIVEN_NAME_ENDINGS.get(script, {}).get(gender, "")
    else:
        ending = rng.pick(consonants) + next(
            (suffix for suffix in FAMILY_NAME_ENDINGS if value.endswith(suffix)), ""
        )

    def generate_stem() -> str:
        return "".join(
            rng.pick(consonants) + rng.pick(vowels) for _ in range(2 + attempt // 3)
        )

    return "-".join(generate_stem() for _ in value.split("-")) + ending


def _get_script_alphabet(word: str) -> tuple[Sequence[str], Sequence[str]]:
    """Return the lowercase consonants and vowels of a word's script.

    For an unlisted script, fall back to its letters at nearby code points.
    """
    script = script_of(word)
    if script in SCRIPT_ALPHABETS:
        return SCRIPT_ALPHABETS[script]
    first_code = ord(word.lower()[0])
    nearby_chars = (
        chr(code) for code in range(max(first_code - 32, 0), first_code + 32)
    )
    letters = [
        char
        for char in nearby_chars
        if char.isalpha() and char == char.lower() and script_of(char) == script
    ]
    return (
        letters or SCRIPT_ALPHABETS["LATIN"][0],
        letters or SCRIPT_ALPHABETS["LATIN"][1],
    )
