"""Tests for benchmark contamination detection. All questions are synthetic."""

import random
import re

import pytest

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sort_rows,
    make_prose,
    with_clashing_columns,
    words,
)
from tilekin.llm import decontamination, jobs
from tilekin.llm.corpus import read_corpus

QUESTION = (
    "{a} buys {n} {unit} of flour and gives {m} {unit} to {b}. {b2} bakes bread with it and thanks {a2}. "
    "How much of the {n2} {unit} does {a3} have left?"
)


def question(a="Alice", b="Bob", n="12", m="5", unit="kg", **overrides) -> str:
    return QUESTION.format(
        **dict(a=a, a2=a, a3=a, b=b, b2=b, n=n, n2=n, m=m, unit=unit) | overrides
    )


ITEMS = [
    (1, question()),
    (2, make_prose(40, 2)),
    (3, "which river flows through old towns"),
    (4, "yes or no"),
    (
        5,
        "Mount Everest Kilimanjaro Denali Elbrus Vinson Aconcagua Kosciuszko Matterhorn Eiger",
    ),
    (6, None),
    (7, ""),
    (2, make_prose(40, 2)),
    (8, "What is 12 + 7 * 3 - 45 / 9?"),
    (9, "小明有12个苹果，给了小红5个，还剩几个？"),
    (10, "Tom runs 5 km in 20 minutes and Ann runs 8 km in 30 minutes. Who is faster?"),
    (11, "Sort: 31, 4, 15, 9, 26, 5, 35, 8, 97, 93"),
]
PASSAGES = {
    "verbatim": (question(), [1], False),
    "shouted": (question().upper().replace(" ", "!!\n"), [1], False),
    "lower case": (question().lower(), [1], False),
    "new values": (
        question("Zoë", "Kwame", "1,250.5", "twenty-five", "pounds"),
        [1],
        True,
    ),
    "lower case, new numbers": (question(n="7", m="3").lower(), [1], True),
    "names in disorder": (
        question(a2="Carl", a3="Dora", b2="Emil", n2="99"),
        [],
        False,
    ),
    "other wording": (
        re.sub("flour|gives|bakes|with|much|does", "other", question()),
        [],
        False,
    ),
    "long excerpt": (" ".join(make_prose(40, 2).split()[10:25]), [2], False),
    "short excerpt": (" ".join(make_prose(40, 2).split()[10:20]), [], False),
    "one word changed": (
        make_prose(40, 2).replace(make_prose(40, 2).split()[20], "other"),
        [2],
        False,
    ),
    "two versions": (
        f"{question('Ann', 'Ben')} {question('Cy', 'Di')} {make_prose(40, 2)}",
        [1, 2],
        True,
    ),
    "short item": ("Which river flows through old towns?", [3], False),
    "a phrase in passing": ("yes or no", [], False),
    "a phrase on its own": ("Yes or no?", [4], False),
    "longer names": (question("Mary Ann", "Juan Carlos"), [1], True),
    "attached units": (question(n="30", m="4").replace(" kg", "kg"), [1], True),
    "arithmetic": (ITEMS[8][1], [8], False),
    "arithmetic, new numbers": ("What is 1.5+20*3-4/90?", [8], True),
    "other arithmetic": ("What is 12 - 7 / 3 + 45 * 9?", [], False),
    "unspaced script": (ITEMS[9][1], [9], False),
    "unspaced script, new numbers": (
        "小明有三十个苹果，给了小红7个，还剩几个？",
        [9],
        True,
    ),
    "mostly slots": (
        "Sam runs 3 miles in 25 min and Eve runs 7 miles in 45 min. Who is faster?",
        [10],
        True,
    ),
    "nothing but numbers": (ITEMS[11][1], [11], False),
    "nothing but other numbers": ("Sort: 1, 2, 3, 4, 5, 6, 7, 8, 9, 10", [], False),
    "a list of names": (ITEMS[4][1], [5], False),
    "another list of names": (
        "North South East West Spring Summer Autumn Winter Monday Friday",
        [],
        False,
    ),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_clashing_columns(
        documents(spark, ITEMS).withColumnRenamed("doc_id", "item_id")
    )


@pytest.fixture(scope="module", params=["spark", "cramped_spark"])
def findings(request) -> dict:
    session = request.getfixturevalue(request.param)
    texts = [
        f"{make_prose(25, 50 + n)} {passage} {make_prose(25, 90 + n)}"
        for n, (passage, *_) in enumerate(PASSAGES.values())
    ]
    items = documents(session, ITEMS).withColumnRenamed("doc_id", "item_id")
    flagged = decontamination.flag_contamination(
        documents(session, dict(enumerate(texts))), items
    )
    return dict(zip(PASSAGES, flagged.orderBy("doc_id").collect()))


@pytest.mark.parametrize("case", PASSAGES)
def test_distinguishes_leaks_from_similar_text(findings, case):
    _, item_ids, reparameterised = PASSAGES[case]
    row = findings[case]
    assert (row.contaminated, row.item_ids, row.reparameterised) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )


def test_verbatim_leaks_match_brute_force(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(tokens[offset:] for offset in range(13))))

    item_ngrams = {
        row.item_id: extract_ngrams(row.text)
        for row in read_corpus(spark, sample_dir, "benchmark").collect()
    }
    doc_ngrams = {
        row.doc_id: extract_ngrams(row.text)
        for row in read_corpus(spark, sample_dir, "documents").collect()
    }
    expected = {
        doc_id: [item for item in sorted(item_ngrams) if item_ngrams[item] & ngrams]
        for doc_id, ngrams in doc_ngrams.items()
    }
    assert any(expected.values())
    assert (
        dict(
            jobs.benchmark_leaks(spark, sample_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )


def tokenize_with_types(text: str, detect_names: bool) -> list[tuple]:
    """Return (placeholder type or literal word, value, word count) for each token."""
    name_pattern = r"(?P<NAME>[A-Z]\w+(?: [A-Z]\w+)*)|" * detect_names
    matches = re.finditer(
        rf"(?P<NUMBER>\d+(?:\.\d+)?)|(?P<UNIT>(?:kg|miles|hours)\b)|{name_pattern}[^\W\d]+",
        text,
    )
    return [
        (match.lastgroup or match[0].lower(), match[0].lower(), len(match[0].split()))
        for match in matches
    ]


def contains_leak(item: list[tuple], text: list[tuple]) -> bool:
    """Detect a leak by brute force: align the item with the text at every offset and apply the leak rules."""

    def count_literals(window: range) -> int:
        return sum(item[i][0].islower() for i in window)

    candidate_windows = (
        [range(a, b) for b in range(a + 8, len(item) + 1)] for a in range(len(item))
    )
    windows = [
        next((w for w in candidates if count_literals(w) >= 4), range(0))
        for candidates in candidate_windows
    ]
    covered = set()
    for offset in range(-len(item), len(text)):
        aligned = {i for i in range(len(item)) if i + offset in range(len(text))}
        aligned = {i for i in aligned if item[i][0] == text[i + offset][0]}
        matched = {
            i for window in windows if aligned.issuperset(window) for i in window
        }
        substitutions = {
            (*item[i][:2], text[i + offset][1]) for i in matched if item[i][0].isupper()
        }
        names = [value for kind, _, value in substitutions if kind == "NAME"]
        if len({old for _, old, _ in substitutions}) - len(names) + len(
            set(names)
        ) >= 0.8 * len(substitutions):
            covered |= matched
    matched_words, matchable_words = (
        sum(item[i][2] for i in positions)
        for positions in (covered, set().union(*windows))
    )
    return matched_words > 0 and matched_words >= min(13, 0.8 * matchable_words)


def test_reparameterised_leaks_match_brute_force(spark):
    rng = random.Random(2)
    pools = (
        ["Ada", "Bo", "Mary Ann", "Juan Carlos Ruiz"],
        ["3", "17", "2.5", "9"],
        ["kg", "miles", "hours"],
    )

    def fill_template(template: list[str], noise_rate: float = 0) -> str:
        slot_values = {
            f"#{n}{m}": v
            for n, pool in enumerate(pools)
            for m, v in enumerate(rng.sample(pool, 3))
        }
        noise = [*slot_values.values(), "other"]
        return ", ".join(
            rng.choice(noise) if rng.random() < noise_rate else slot_values.get(t, t)
            for t in template
        )

    slots = [f"#{kind}{number}" for kind in range(3) for number in range(3)]
    templates = [
        words(4 + n, n) + rng.choices(slots, k=rng.randint(4, 12)) for n in range(12)
    ]
    templates = [rng.sample(template, len(template)) for template in templates]
    items = dict(enumerate(map(fill_template, templates)))
    texts = {
        n: f"{make_prose(5, n)} {fill_template(templates[n % 12][rng.choice([0, 0, 3]) :], n % 5 / 20)}. {make_prose(5, -n)}"
        for n in range(240)
    }

    def is_leaked(item: str, text: str) -> bool:
        return any(
            contains_leak(
                tokenize_with_types(item, detect_names),
                tokenize_with_types(text, detect_names),
            )
            for detect_names in (0, 1)
        )

    expected = {
        n: [item_id for item_id, item in items.items() if is_leaked(item, text)]
        for n, text in texts.items()
    }
    assert 60 < sum(map(bool, expected.values())) < 200
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    flagged = decontamination.flag_contamination(documents(spark, texts), benchmark)
    assert dict(flagged.select("doc_id", "item_ids").collect()) == expected


def test_windows_do_not_cross_document_boundaries(spark, benchmark):
    tokens = make_prose(40, 2).split()
    docs = documents(
        spark,
        {1: " ".join(tokens[:10]), 2: " ".join(tokens[10:20]), 3: make_prose(40, 2)},
        1,
    )
    assert collect_sorted(decontamination.find_leaked_items(docs, benchmark)) == [
        (3, 2, 40, 40, False)
    ]


def test_edge_case_rows(spark, benchmark):
    contaminated_rows = [
        (6, question()),
        (None, question()),
        (8, f"{LONG_TEXT} {question()}"),
        (9, question()),
        (9, question()),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + contaminated_rows))
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes and collect_sorted(
        clean_docs.select("doc_id", "text")
    ) == sort_rows(EDGE_CASE_ROWS)


def test_empty_tables(spark, benchmark):
    assert decontamination.flag_contamination(documents(spark, []), benchmark).isEmpty()
    assert decontamination.drop_contaminated(
        documents(spark, ITEMS), benchmark.limit(0)
    ).count() == len(ITEMS)
    blank_docs = documents(spark, {1: None, 2: "?"})
    for items in (benchmark, blank_docs.withColumnRenamed("doc_id", "item_id")):
        assert decontamination.drop_contaminated(blank_docs, items).count() == 2
