"""Test replacement of personal data with surrogates. All people, numbers and addresses are fictitious."""

import ipaddress
import random
import re
from collections import defaultdict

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
from tilekin.llm import jobs, surrogates
from tilekin.llm.corpus import read_corpus
from tilekin.llm.entities import find_mentions, script_of
from tilekin.llm.names import GIVEN_NAMES
from tilekin.llm.stand_ins import GIVEN_NAME_ENDINGS, draw, format_surrogate
from tilekin.llm.surrogates import (
    assign_surrogates,
    replace_personal_data,
    encrypt_value,
    decrypt_value,
)

KEY = b"a key for the tests"
IDENTIFIERS = {
    "Jo.Doe7@mail.example.com": "email",
    "иван@example.org": "email",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "+49 (0)30 1234567890": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:7334": "ipv6",
    "4111 1111 1111 1111": "card",
    "5500000000000004": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "078-05-1120": "ssn",
}
NON_PII_TEXT = "2.0.1 of 2024-01-15 at 12:30:45, 999.1.1.1, 4111111111111112, 1.2.3.4.5. Mary. Then Paul ran."


def layout(text: str) -> str:
    return re.sub(r"\w", "x", text)


@pytest.mark.parametrize("written", IDENTIFIERS)
@pytest.mark.parametrize("attempt", range(4))
def test_surrogate_is_valid_and_preserves_format(written, attempt):
    ((start, end, kind, value, _),) = find_mentions(f"see {written}.")
    assert (start, end, kind) == (4, 4 + len(written), IDENTIFIERS[written])
    surrogate = draw(KEY, kind, value, None, attempt)
    formatted = format_surrogate(kind, written, surrogate)
    assert value != surrogate != draw(b"another key", kind, value, None, attempt)
    assert [mention[2:4] for mention in find_mentions(formatted)] == [(kind, surrogate)]
    assert layout(formatted) == layout(written)
    assert kind != "email" or (script_of(formatted), formatted[0].isupper()) == (
        script_of(written),
        written[0].isupper(),
    )


@pytest.mark.parametrize("written", IDENTIFIERS)
def test_surrogate_remains_valid_across_retries(written):
    ((_, _, kind, value, _),) = find_mentions(written)
    for attempt in range(60):
        surrogate = draw(KEY, kind, value, None, attempt)
        formatted = format_surrogate(kind, written, surrogate)
        assert [mention[2:4] for mention in find_mentions(formatted)] == [
            (kind, surrogate)
        ]
        assert kind in ("email", "ipv4", "ipv6") or layout(formatted) == layout(written)


@pytest.mark.parametrize("script, gender", GIVEN_NAMES)
def test_given_names_preserve_gender_and_script(script, gender):
    name = GIVEN_NAMES[script, gender][0]
    listed_name, generated_name = (
        draw(KEY, "given_name", name, gender, attempt) for attempt in (0, 5)
    )
    assert listed_name in GIVEN_NAMES[script, gender]
    assert generated_name.endswith(GIVEN_NAME_ENDINGS[script][gender]) and set(
        map(script_of, generated_name)
    ) == {script}


def test_family_names_preserve_gendered_suffix_and_script():
    assert draw(KEY, "family_name", "петрова", None, 0).endswith("ова")
    assert set(map(script_of, draw(KEY, "family_name", "գրիգորյան", None, 0))) == {
        "ARMENIAN"
    }


@pytest.mark.parametrize(
    "text, people",
    [
        ("My name is Priyanka Raman.", [("priyanka", "female"), ("raman", None)]),
        ("Меня зовут Тимур, и Тимур спешит.", [("тимур", "male")] * 2),
        ("my name is Dr. Quill", [("quill", None)]),
        ("Prof. Dr. Quill", [("quill", None)]),
        (
            "Ask Tomasz Nowak <nowak.tomasz7@example.com>.",
            [("tomasz", "male"), ("nowak", None)],
        ),
        (
            "John Fitzgerald Kennedy",
            [("john", "male"), ("fitzgerald", "neutral"), ("kennedy", None)],
        ),
        (
            "John F. Kennedy. Then more.",
            [("john", "male"), ("f", None), ("kennedy", None)],
        ),
        ("Dear Xiomara Miller Foundation", [("xiomara", "female"), ("miller", None)]),
        ("PLEASE CALL JOHN QUILL RIGHT NOW", [("john", "male"), ("quill", None)]),
        ("Dr. van der Berg", [("berg", None)]),
        ("Sales are up. Team leads write to sales.team@example.com.", []),
    ],
)
def test_detects_unlisted_names_from_context(text, people):
    ((_, detection_flags),) = surrogates._prefilter_texts([text])
    assert [
        (m.value, m.gender)
        for m in find_mentions(text, **detection_flags)
        if m.kind != "email"
    ] == people


def test_ignores_numbers_and_words_that_resemble_pii():
    assert find_mentions(NON_PII_TEXT) == []


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_entity_gets_same_surrogate_across_documents(request, session):
    texts = {
        1: "Mary Quill (+1 (202) 555-0143) met John Quill. Ms. Quill said that MARY was late.",
        2: "😀 Call 202.555.0143 for Mary Quill or Ольга Петрова.",
        3: " and ".join(IDENTIFIERS),
        4: NON_PII_TEXT,
    }
    rows = {
        r.doc_id: r
        for r in replace_personal_data(
            documents(request.getfixturevalue(session), texts), KEY
        ).collect()
    }
    surrogates_by_id = {
        doc_id: [row.text[span.start : span.end] for span in row.surrogates]
        for doc_id, row in rows.items()
    }
    mary, quill, phone, john = surrogates_by_id[1][:4]
    assert (
        rows[1].text
        == f"{mary} {quill} ({phone}) met {john} {quill}. Ms. {quill} said that {mary.upper()} was late."
    )
    assert surrogates_by_id[2][:3] == [
        ".".join(re.findall(r"\d{3,}", phone)),
        mary,
        quill,
    ]
    assert [span.kind for span in rows[3].surrogates] == list(IDENTIFIERS.values())
    assert rows[4].text == NON_PII_TEXT
    original_values = {"Mary", "Quill", "John", "Ольга", "Петрова", *IDENTIFIERS}
    assert not original_values.intersection(
        surrogate
        for doc_surrogates in surrogates_by_id.values()
        for surrogate in doc_surrogates
    )


def test_surrogates_are_consistent_across_formats_and_tables_hold_no_plaintext_pii(
    spark, monkeypatch
):
    tables = []
    original_materialize = surrogates.materialize_as_table
    monkeypatch.setattr(
        surrogates,
        "materialize_as_table",
        lambda df: tables.append(original_materialize(df)) or tables[-1],
    )
    texts = [
        "My name is Priyanka Raman.",
        "Priyanka Raman wrote the report.",
        "+33 6 12 34 56 78,+33612345678",
        "BE68 5390 0754 7034 BIC GKCCBEBB",
        "Mary Quill <mary.quill@mail.test>",
        "mary.quill@mail.test mary.quill@post.test",
    ]
    rows = (
        replace_personal_data(documents(spark, dict(enumerate(texts))), KEY)
        .orderBy("doc_id")
        .collect()
    )
    with_context, without_context, phones, iban, name_and_email, emails = (
        row.text for row in rows
    )

    assert (
        with_context != texts[0]
        and without_context == f"{with_context[11:-1]} wrote the report."
    )
    spaced, compact = phones.split(",")
    assert spaced.replace(" ", "") == compact != "+33612345678" and compact.startswith(
        "+33"
    )
    assert iban != texts[3] and re.fullmatch(r"BE\d\d( \d{4}){3} BIC GKCCBEBB", iban)
    given_name, family_name, email = re.fullmatch(
        r"(\w+) (\w+) <(.*)>", name_and_email
    ).groups()
    assert email.startswith(f"{given_name}.{family_name}".lower())
    assert emails.split()[0] == email != emails.split()[1]
    table_contents = repr([table.collect() for table in tables]).lower()
    assert not any(
        value in table_contents
        for value in ("priyanka", "raman", "quill", "612345678", "53900754")
    )


def test_replaces_injected_entities_of_every_kind(spark):
    rng = random.Random(0)

    def fill_digits(pattern: str) -> str:
        return re.sub("#", lambda _: rng.choice("123456789"), pattern)

    def make_card_number() -> str:
        payload = fill_digits("4##############")
        luhn_terms = (
            sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(payload)
        )
        return rng.choice(["", " ", "-"]).join(
            re.findall("....", f"{payload}{-sum(luhn_terms) % 10}")
        )

    def make_iban() -> str:
        bban = fill_digits("#" * 18)
        return " ".join(
            re.findall(".{1,4}", f"DE{98 - int(f'{bban}131400') % 97:02}{bban}")
        )

    def make_name(index: int) -> tuple[str, str]:
        given_name, family_name = (
            f"{word}x".capitalize() for word in words(2, 1000 + index // 2)
        )
        templates = (
            "Dr. {} {}",
            "my name is {} {}",
            "Kevin {} {}",
            "Mrs {} van {}",
            "Prof. {} J. {}",
        )
        mention = ("{} {}" if index % 2 else rng.choice(templates)).format(
            given_name, family_name
        )
        return (
            (mention.upper(), family_name.upper())
            if index % 10 == 1
            else (mention, family_name)
        )

    factories = {
        "email": lambda: fill_digits(
            rng.choice(["user###@mail.test", "a.b+c##@x.y.test"])
        ),
        "phone": lambda: fill_digits(
            rng.choice(["(2##) 555-####", "+44 20 #### ####", "+8190########"])
        ),
        "ipv4": lambda: str(ipaddress.IPv4Address(rng.getrandbits(32))),
        "ipv6": lambda: str(
            ipaddress.IPv6Address(0x20010DB8 << 96 | rng.getrandbits(48))
        ),
        "ssn": lambda: fill_digits("2##-##-####"),
        "card": make_card_number,
        "iban": make_iban,
    }
    entities = [
        (kind, *[factory()] * 2)
        for kind, factory in factories.items()
        for _ in range(30)
    ]
    entities += [("name", *make_name(index)) for index in range(60)]
    texts = {
        n: f"{make_prose(9, n)} See {mention}, {make_prose(9, -n)}"
        for n, (_, mention, _) in enumerate(entities)
    }
    replaced_by_kind = defaultdict(list)
    for row in replace_personal_data(documents(spark, texts), KEY).collect():
        kind, _, value = entities[row.doc_id]
        replaced_by_kind[kind].append(value not in row.text)
        assert row.text.startswith(make_prose(9, row.doc_id)) and row.text.endswith(
            make_prose(9, -row.doc_id)
        )
    assert {
        kind: sum(flags) / len(flags) for kind, flags in replaced_by_kind.items()
    } == dict.fromkeys(replaced_by_kind, 1)


def test_resolves_collisions_in_a_small_value_space(spark):
    addresses = [
        f"1.{a}.{b}.{c}" for a in range(10) for b in range(10) for c in range(5)
    ]
    entities = [(encrypt_value(KEY, address), "ipv4", None) for address in addresses]
    entities += [
        (encrypt_value(KEY, name), "given_name", "female")
        for name in GIVEN_NAMES["GREEK", "female"][:4]
    ]
    entities_df = spark.createDataFrame(
        entities, "entity binary, kind string, gender string"
    )
    mapping = {
        decrypt_value(KEY, entity): decrypt_value(KEY, surrogate)
        for entity, surrogate in assign_surrogates(entities_df, KEY).collect()
    }
    assert len({draw(KEY, "ipv4", address, None, 0) for address in addresses}) < len(
        addresses
    )
    assert len(set(mapping.values())) == len(mapping) == len(entities)
    assert not set(mapping.values()) & set(mapping)


def test_job_replaces_pii_and_preserves_other_text(spark, sample_dir):
    texts = dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = jobs.pseudonymised_documents(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_surrogates for row in rows)
    for row in rows:
        original, restored = texts[row.doc_id], row.text
        assert not any(
            identifier in row.text
            for identifier in re.findall(
                r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+", original
            )
        )
        for span, mention in reversed(
            list(zip(row.surrogates, find_mentions(original), strict=True))
        ):
            restored = (
                restored[: span.start]
                + original[mention.start : mention.end]
                + restored[span.end :]
            )
        assert restored == original


def test_edge_case_rows(spark):
    pii_rows = [
        (6, "a@example.com"),
        (6, "b@example.com"),
        (None, f"{LONG_TEXT} a@example.com"),
        (6, "a@example.com"),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + pii_rows))
    pseudonymised_df = replace_personal_data(docs)
    assert pseudonymised_df.columns == docs.columns
    assert collect_sorted(
        pseudonymised_df.filter("size(surrogates) = 0").select("doc_id", "text")
    ) == sort_rows(EDGE_CASE_ROWS)
    emails = [
        row.text.split()[-1]
        for row in pseudonymised_df.filter("size(surrogates) = 1").collect()
    ]
    assert (
        sorted(map(emails.count, emails)) == [1, 3, 3, 3]
        and "a@example.com" not in emails
    )


def test_empty_table(spark):
    assert replace_personal_data(documents(spark, [])).collect() == []
