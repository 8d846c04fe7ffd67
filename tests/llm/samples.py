"""Small test corpora and helpers to build them. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their own intermediate and output columns.
CLASHING_NAMES = """
    count key name row rows list route salt piece place run head parts position block identity last copies
    keep_id kept component hub cell load digest band keys window values slots strength score features
    unwanted _unwanted replacements rewritten entity size tokens group shard slot weight length part
    bucket content payload secrets surrogates tokenizer n_tokens found runs collapsed point measured
    kind cells members number links n_links component_id root key_shard row_address _word _bits
""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklprstvz" for vowel in "aeiouäé"]


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def make_prose(count: int, seed: int) -> str:
    tokens = words(count, seed)
    return " ".join(
        f"{' '.join(tokens[start : start + 9]).capitalize()}."
        for start in range(0, count, 9)
    )


def edited(text: str, num_edits: int, seed: int) -> str:
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(num_edits, seed),
    ):
        tokens[index] = f"{word}x"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: dict | list[tuple], partitions: int = 3
) -> DataFrame:
    ids, texts = (
        zip(*(rows.items() if isinstance(rows, dict) else rows)) if rows else ((), ())
    )
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(partitions)


def embeddings(
    spark: SparkSession, rows: list[tuple], element_type: pa.DataType = pa.float32()
) -> DataFrame:
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type), "label": pa.int32()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


LONG_TEXT = make_prose(40_000, 1)

# Null, empty, blank and very long texts; a duplicate row, a duplicate id, null ids and int64 boundary ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, LONG_TEXT),
    (5, make_prose(30, 5)),
    (5, make_prose(30, 5)),
    (6, "a lesser text"),
    (6, "the greater text 語 😀"),
    (None, make_prose(20, 7)),
    (None, None),
    (-(2**63), "extreme"),
    (2**63 - 1, "extreme"),
]
EDGE_CASE_DOCUMENTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}
