"""Pseudonymize personal data with keyed surrogates that keep a corpus natural and consistent.

All mentions of an entity across the corpus get the same surrogate, regardless of formatting. The surrogate
preserves the entity's kind, gender, script and format. A full name identified as a person's in one text is
also replaced in all other texts, and a name within an email address is replaced with that name's surrogate.
Surrogates are checked for collisions with each other and with every real entity, so no two entities are
merged and no surrogate is someone's real data.

Entity values are encrypted with the key before they leave a task, so no table or shuffle holds them in
plaintext.
"""

import hashlib
import hmac
import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tilekin.llm import names
from tilekin.llm.corpus import (
    map_texts,
    unique_column_name,
    iter_text_batches,
    text_or_empty,
)
from tilekin.llm.entities import (
    IDENTIFIER_PREFILTER,
    email_local_words,
    find_mentions,
    gather_evidence,
)
from tilekin.llm.stand_ins import draw, format_surrogate
from tilekin.operators.skew import broadcast_if_small, skew_join
from tilekin.session import materialize_as_table

_TAG_BYTES = 16
# If 10% of a format's values are unused, fewer than one entity in 10^11 needs more attempts than this.
_MAX_ATTEMPTS = 256

_ENTITY = pa.struct({"entity": pa.binary(), "kind": pa.string(), "gender": pa.string()})
_FINDINGS = pa.schema(
    {
        "row": pa.int64(),
        "entities": pa.list_(_ENTITY),
        "full_names": pa.list_(
            pa.struct({"pair": pa.int64(), "parts": pa.list_(_ENTITY)})
        ),
        "pairs": pa.list_(pa.int64()),
    }
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Pseudonymize `text` and add `surrogates`: the `kind`, `start` and `end` of each one in the new text.

    With the same secret `key`, an entity gets the same surrogate across corpora unless there is a collision.
    The default key is a digest of all rows, so reruns are deterministic and the key can only be derived from
    the original data. Initials are replaced with other letters, but there are too few to keep them unique.

    Texts are scanned in full. Null texts and texts without personal data are unchanged. Rows with a null or
    duplicate id are each rewritten, and empty input gives empty output. All columns are preserved, except
    that an existing `surrogates` column is overwritten.
    """
    row_hash = xxhash64("doc_id", "text")
    if key is None:
        digests = (
            F.sum(xxhash64(lit(salt), "text").cast("decimal(38, 0)"))
            for salt in range(4)
        )
        key = repr(tuple(docs.agg(*digests).first())).encode()
    texts = docs.select(row_hash.alias("row"), text_or_empty().alias("text"))
    findings = materialize_as_table(
        map_texts(texts, partial(_extract_entities, key), from_arrow_schema(_FINDINGS))
    )

    full_names = (
        findings.select(inline("full_names"))
        .groupBy("pair")
        .agg(F.max("parts").alias("parts"))
    )
    pairs = findings.select("row", explode("pairs").alias("pair"))
    matched_names = skew_join(pairs, materialize_as_table(full_names), "pair").select(
        "row", inline("parts")
    )
    mentions = materialize_as_table(
        findings.select("row", inline("entities")).union(matched_names)
    )

    with_surrogates = skew_join(mentions, assign_surrogates(mentions, key), "entity")
    replacements_col = unique_column_name(docs, "replacements")
    result_col = unique_column_name(docs, "rewritten")
    by_row = with_surrogates.groupBy("row").agg(
        collect_set(struct("kind", "entity", "surrogate")).alias("list")
    )
    by_row = broadcast_if_small(
        materialize_as_table(
            by_row.select(struct("row", "list").alias(replacements_col))
        )
    )

    return_type = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )

    def rewrite_texts(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        return _apply_replacements(key, texts, replacements)

    affected_text = when(col(replacements_col).isNotNull(), text_or_empty())
    return (
        docs.join(by_row, row_hash == col(replacements_col)["row"], "left")
        .withColumn(
            result_col,
            arrow_udf(rewrite_texts, return_type)(
                affected_text, sort_array(col(replacements_col)["list"])
            ),
        )
        .withColumns(
            {
                "text": coalesce(col(result_col)["text"], "text"),
                "surrogates": col(result_col)["spans"],
            }
        )
        .drop(replacements_col, result_col)
    )


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign an encrypted `surrogate` to each encrypted `entity` in `mentions`, given its `kind` and `gender`.

    A candidate is generated for every entity and rejected if it is a real value or already assigned. If
    several entities have the same candidate, the smallest entity gets it. The others retry, always within
    their format; the job fails if about half of a format's values are real. Email addresses are processed
    last so that they can reuse the surrogates of the names they contain.
    """

    def extract_encrypted_words(addresses: pa.Array) -> pa.Array:
        word_lists = (
            email_local_words(decrypt_value(key, address))
            for address in addresses.to_pylist()
        )
        return pa.array(
            [[encrypt_value(key, word) for word in set(words)] for words in word_lists],
            pa.list_(pa.binary()),
        )

    # A word used as a given name keeps its gender, even if it is also used as a family name.
    deduplicated = mentions.groupBy("entity").agg(
        F.max("kind").alias("kind"), F.min("gender").alias("gender")
    )
    empty_names = expr(
        "CAST(array() AS array<struct<word: binary, surrogate: binary>>)"
    )
    entities = materialize_as_table(deduplicated.withColumn("names", empty_names))
    real_values = entities.select(col("entity").alias("surrogate"))
    non_email_surrogates = _generate_unique_surrogates(
        entities.where("kind != 'email'"), real_values, key
    )

    emails = entities.where("kind = 'email'").drop("names")
    email_words = emails.withColumn(
        "word",
        explode_outer(arrow_udf(extract_encrypted_words, "array<binary>")("entity")),
    )
    by_email = skew_join(
        email_words, non_email_surrogates.toDF("word", "surrogate"), "word", "left"
    ).groupBy(emails.columns)
    name_surrogates = collect_list(
        when(col("surrogate").isNotNull(), struct("word", "surrogate"))
    )
    emails_with_names = materialize_as_table(
        by_email.agg(name_surrogates.alias("names"))
    )
    return non_email_surrogates.union(
        _generate_unique_surrogates(emails_with_names, real_values, key)
    )


def encrypt_value(key: bytes, value: str) -> bytes:
    """Encrypt a value deterministically, using its HMAC as the nonce, so that equal values stay equal."""
    tag = hmac.digest(key, b"seal " + value.encode(), "sha256")[:_TAG_BYTES]
    return tag + _xor_with_keystream(key, tag, value.encode())


def decrypt_value(key: bytes, ciphertext: bytes) -> str:
    """Decrypt a value produced by `encrypt_value`."""
    return _xor_with_keystream(
        key, ciphertext[:_TAG_BYTES], ciphertext[_TAG_BYTES:]
    ).decode()


def _xor_with_keystream(key: bytes, tag: bytes, content: bytes) -> bytes:
    keystream = hashlib.shake_256(hmac.digest(key, b"mask " + tag, "sha256")).digest(
        len(content)
    )
    return (int.from_bytes(content) ^ int.from_bytes(keystream)).to_bytes(len(content))


def _generate_unique_surrogates(
    pending: DataFrame, real_values: DataFrame, key: bytes
) -> DataFrame:
    def generate_candidate(
        entity: bytes,
        kind: str,
        gender: str | None,
        attempt: int,
        encrypted_names: list[dict],
    ) -> bytes:
        name_surrogates = {
            decrypt_value(key, name["word"]): decrypt_value(key, name["surrogate"])
            for name in encrypted_names
        }
        return encrypt_value(
            key,
            draw(
                key, kind, decrypt_value(key, entity), gender, attempt, name_surrogates
            ),
        )

    def generate_candidates(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(generate_candidate, *(column.to_pylist() for column in columns)),
            pa.binary(),
        )

    assigned = pending.limit(0).selectExpr("entity", "entity AS surrogate")
    for attempt in range(_MAX_ATTEMPTS):
        if pending.isEmpty():
            return assigned
        surrogate = arrow_udf(generate_candidates, "binary")(
            "entity", "kind", "gender", lit(attempt), "names"
        )
        candidates = pending.select("entity", surrogate.alias("surrogate"))
        unique_candidates = candidates.groupBy("surrogate").agg(
            F.min("entity").alias("entity")
        )
        used_values = real_values.union(assigned.select("surrogate"))
        accepted = materialize_as_table(
            unique_candidates.join(used_values, "surrogate", "anti")
        )
        assigned = assigned.unionByName(accepted)
        pending = materialize_as_table(pending.join(accepted, "entity", "anti"))
    raise RuntimeError(
        f"too few {pending.first().kind} values are left to give each entity its own"
    )


def _prefilter_texts(texts: list[str]) -> Iterator[tuple[int, dict]]:
    """Yield the index of each text that may contain mentions, with flags for the types to search for."""
    column = pa.array(texts, pa.large_string())
    may_have_identifiers, may_have_names = (
        np.asarray(pc.match_substring_regex(column, pattern))
        for pattern in (IDENTIFIER_PREFILTER, names.NAME_PREFILTER_PATTERN)
    )
    for index in np.flatnonzero(may_have_identifiers | may_have_names).tolist():
        yield index, {
            "with_identifiers": may_have_identifiers[index],
            "with_names": may_have_names[index],
        }


def _extract_entities(
    key: bytes, rows: pa.RecordBatch, texts: list[str]
) -> pa.RecordBatch:
    """Extract each text's entities, full names, and keyed hashes of all word `pairs` that may be names."""
    pair_key = hmac.digest(key, b"pair", "sha256")

    def hash_words(*words: str) -> int:
        hashed = hashlib.blake2b(" ".join(words).encode(), key=pair_key, digest_size=8)
        return int.from_bytes(hashed.digest(), signed=True)

    def encrypt_entities(mentions: list) -> list[tuple]:
        distinct = dict.fromkeys(
            (m.value, m.kind, m.gender) for m in mentions if m.kind != "initial"
        )
        return [
            (encrypt_value(key, value), kind, gender)
            for value, kind, gender in distinct
        ]

    findings = []
    for index, search_flags in _prefilter_texts(texts):
        identifiers, runs, people = gather_evidence(texts[index], **search_flags)
        names_without_initials = (
            [part for part in person if part.kind != "initial"] for person in people
        )
        full_names = [
            pair for parts in names_without_initials for pair in _name_match_keys(parts)
        ]
        findings.append(
            (
                rows["row"][index].as_py(),
                encrypt_entities([*identifiers, *itertools.chain(*people)]),
                [
                    (
                        hash_words(first.value, last.value),
                        encrypt_entities([first, last]),
                    )
                    for first, last in full_names
                ],
                [
                    hash_words(*pair)
                    for pair in {pair for run in runs for pair in run.neighbours()}
                ],
            )
        )
    return pa.RecordBatch.from_struct_array(pa.array(findings, pa.struct(_FINDINGS)))


def _name_match_keys(parts: list[names.NamePart]) -> set[tuple]:
    """Return the pairs of name parts used to match the same person in other texts."""
    return {*itertools.pairwise(parts), *((part, parts[-1]) for part in parts[:-1])}


def _apply_replacements(
    key: bytes, texts: pa.Array, replacements: pa.Array
) -> pa.Array:
    rewritten = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    for rows, batch in iter_text_batches(texts):
        for index, search_flags in _prefilter_texts(batch):
            row, text = rows.start + index, batch[index]
            entries = replacements[row].as_py()
            kinds = {
                decrypt_value(key, entry["entity"]): entry["kind"] for entry in entries
            }
            surrogates = {
                decrypt_value(key, entry["entity"]): decrypt_value(
                    key, entry["surrogate"]
                )
                for entry in entries
            }
            known_names = [
                names.NamePart(kind, value)
                for value, kind in kinds.items()
                if kind.endswith("_name")
            ]
            parts, cursor, output_length = [], 0, 0
            for start, end, kind, value, _ in find_mentions(
                text, known_names, **search_flags
            ):
                surrogate = (
                    draw(key, kind, value) if kind == "initial" else surrogates[value]
                )
                parts += [
                    text[cursor:start],
                    format_surrogate(kind, text[start:end], surrogate),
                ]
                output_length += len(parts[-2]) + len(parts[-1])
                spans[row].append((kind, output_length - len(parts[-1]), output_length))
                cursor = end
            rewritten[row] = "".join([*parts, text[cursor:]])
    return pa.StructArray.from_arrays(
        [pa.array(rewritten, pa.string()), pa.array(spans, _SPANS_TYPE)],
        ["text", "spans"],
    )
