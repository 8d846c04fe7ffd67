"""Detect person names in runs of capitalised words, and classify each part of a name.

A name is recognised by a preceding title or introduction phrase, by a listed given or family name, or by
a matching email address. It may include middle names, initials and particles, and may be in all caps.
"""

import itertools
from collections.abc import Container, Iterator
from typing import NamedTuple

import regex

# Common given names by script and gender, common family names, and titles by implied gender.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """
        aisha alice amanda amy angela anna ashley barbara camille carmen carol claire deborah elena
        elizabeth emily emma fatima hannah helen isabel jane jennifer jessica julia karen katharina laura
        linda lisa lucía margaret maria marie mary melissa michelle nancy nicole olivia patricia priya
        rachel rebecca sandra sarah sofia sophie stephanie susan
    """.split(),
    (
        "LATIN",
        "male",
    ): """
        ahmed alexander andreas andrew anthony antonio benjamin bob brian carlos charles christopher daniel
        david edward eric george hans henry jacob james jason javier jean john jonathan josé joseph joshua
        juan kenneth kevin luis matthew michael miguel mohammed nicholas paul peter pierre richard robert
        ryan samuel stephen steven thomas timothy william
    """.split(),
    (
        "CYRILLIC",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "CYRILLIC",
        "male",
    ): """
        александр алексей андрей владимир дмитрий иван михаил николай павел сергей
    """.split(),
    ("GREEK", "female"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία".split(),
    ("GREEK", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}
FAMILY_NAMES = frozenset("""
    anderson chen davis dubois fernández fischer garcia garcía gonzalez gonzález harris hernandez jackson
    johnson jones khan kumar lewis lopez lópez martinez martínez meyer miller moore müller nguyen patel perez
    robinson rodriguez rossi sanchez schmidt schneider silva singh smith taylor thompson wang weber williams
    wilson zhang
    """.split())
TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora"),
    "male": ("Mr", "Herr", "Monsieur", "Señor"),
    "neutral": ("Dr", "Prof", "Mx"),
}
# Self-introduction phrases, and the suffixes used to infer the gender of an unlisted name.
INTRODUCTION_PHRASES = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)
GENDER_ENDINGS = {
    "female": ("a", "ette", "elle", "ine", "а", "я", "α", "η"),
    "male": ("o", "us", "sz", "й", "н", "р", "м", "ς"),
}
# Lowercase particles within names, and stop words often capitalised next to a name but not part of it.
NAME_PARTICLES = (
    "al bin da de del della den der di dos du la le ten ter van von".split()
)
COMMON_WORDS = frozenset("""
    a about after an and as ask at before but by call dear for from has hello hi i if in is of on or said
    says see thanks that the then this to was when with
    """.split())

CAPITALISED_WORD_PATTERN = (
    r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]*+(?:-\p{Lu}[\p{L}\p{M}]*+)*"
)

_GIVEN_NAME_GENDERS = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_TITLE_GENDERS = {
    title.lower(): gender for gender, titles in TITLES.items() for title in titles
}
_TITLE_PATTERN = "|".join(
    variant for title in _TITLE_GENDERS for variant in (title.title(), title.upper())
)
_NAME_SEPARATOR_PATTERN = rf" (?:(?:{'|'.join(NAME_PARTICLES)}) )*"
# A full stop ends a run unless it belongs to a title or an initial.
_CAPITALISED_RUN_PATTERN = rf"\b(?P<word>{CAPITALISED_WORD_PATTERN})(?:(?:(?<=\b(?:{_TITLE_PATTERN}|\p{{Lu}}))\.)?{_NAME_SEPARATOR_PATTERN}(?P<word>{CAPITALISED_WORD_PATTERN}))*"
# Longer uppercase runs are treated as all-caps text, where only the name lists can show where a name ends.
_ALL_CAPS_WORD_THRESHOLD = 4

# Cheap prefilter that matches every text containing a name.
NAME_PREFILTER_PATTERN = rf"(?:\p{{Lu}}[\pL\pM]*|(?:{_TITLE_PATTERN}|\p{{Lu}})\.){_NAME_SEPARATOR_PATTERN}\p{{Lu}}|(?i:{'|'.join(INTRODUCTION_PHRASES)}) \p{{Lu}}"


class NamePart(NamedTuple):
    """A lowercased `given_name`, `family_name` or `initial`, with its start offset in the text."""

    kind: str
    value: str
    gender: str | None = None
    start: int | None = None


class CapitalisedRun(NamedTuple):
    """Consecutive capitalised `words`, lowercased, with their start offsets and context flags."""

    words: list[str]
    starts: list[int]
    introduced: bool
    shouted: bool

    def neighbours(self) -> Iterator[tuple[str, str]]:
        """Yield each pair of adjacent words, skipping initials, that could be a given and a family name."""
        return (
            pair
            for pair in itertools.pairwise(w for w in self.words if len(w) > 1)
            if _is_name_candidate(*pair)
        )


def find_capitalised_runs(text: str) -> Iterator[CapitalisedRun]:
    """Yield the runs that may contain a name: multi-word runs, and single words after an introduction phrase."""
    lookback = max(map(len, INTRODUCTION_PHRASES)) + 1
    for match in regex.finditer(_CAPITALISED_RUN_PATTERN, text):
        words = match.captures("word")
        introduced = (
            text[max(match.start() - lookback, 0) : match.start()][:-1]
            .lower()
            .endswith(INTRODUCTION_PHRASES)
        )
        if introduced or len(words) > 1:
            is_all_caps = len(words) > _ALL_CAPS_WORD_THRESHOLD and match[0].isupper()
            yield CapitalisedRun(
                [word.lower() for word in words],
                match.starts("word"),
                introduced,
                is_all_caps,
            )


def extract_person_names(
    run: CapitalisedRun, known_pairs: Container[tuple[str, str]] = ()
) -> Iterator[list[NamePart]]:
    """Yield the parts of each name in a run. `known_pairs` holds word pairs known to form a name."""
    words, end = run.words, 0
    for index, word in enumerate(words):
        title_gender = _TITLE_GENDERS.get(words[index - 1]) if index else None
        has_cue = title_gender or (run.introduced and not index)
        pair = tuple(words[index : index + 2])
        is_known = len(set(pair)) == 2 and (
            word in _GIVEN_NAME_GENDERS
            or pair[1] in FAMILY_NAMES
            or pair in known_pairs
        )
        if index >= end and (has_cue or is_known) and _is_name_candidate(word):
            end = _find_name_end(run, index)
            full_word_indices = [i for i in range(index, end) if len(words[i]) > 1]
            if full_word_indices and (has_cue or end - index > 1):
                family_index = (
                    full_word_indices[-1] if title_gender or end - index > 1 else None
                )
                yield [
                    _build_name_part(
                        words[i], run.starts[i], i == family_index, title_gender
                    )
                    for i in range(index, end)
                ]


def _is_name_candidate(*words: str) -> bool:
    return COMMON_WORDS.isdisjoint(words) and _TITLE_GENDERS.keys().isdisjoint(words)


def _find_name_end(run: CapitalisedRun, start: int) -> int:
    """Return the exclusive end index of the name beginning at word `start`.

    A name extends to the end of its run, or to a listed family name that is not followed by another.
    """
    end = start + 1
    for index in range(start + 1, len(run.words)):
        word = run.words[index]
        last_word = run.words[end - 1]
        is_complete = last_word in FAMILY_NAMES or (
            run.shouted and last_word not in _GIVEN_NAME_GENDERS
        )
        if (len(word) > 1 and not _is_name_candidate(word)) or (
            is_complete and word not in FAMILY_NAMES
        ):
            break
        if len(word) > 1:
            end = index + 1
    return end


def _build_name_part(
    word: str, start: int, is_family_name: bool, title_gender: str | None
) -> NamePart:
    """Build a name part, inferring a given name's gender from the name lists, then its title, then its suffix."""
    if is_family_name or len(word) == 1:
        return NamePart(
            "family_name" if is_family_name else "initial", word, None, start
        )
    suffix_genders = (
        gender for gender, suffixes in GENDER_ENDINGS.items() if word.endswith(suffixes)
    )
    candidates = (_GIVEN_NAME_GENDERS.get(word), title_gender, *suffix_genders)
    return NamePart(
        "given_name",
        word,
        next((g for g in candidates if g in GENDER_ENDINGS), "neutral"),
        start,
    )
