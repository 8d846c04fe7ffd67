"""End-to-end pipeline tests on a synthetic corpus with documents for each filtering stage to remove."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.samples import (
    documents,
    edited,
    make_prose,
    with_clashing_columns,
    words,
)
from tilekin.sources.outputs import read_output

BENCHMARK_ITEM = make_prose(30, 999)
CLEAN_DOCS = {n: make_prose(100, n) for n in range(59)} | {
    59: f"{make_prose(300_000, 59)}{' ' * 1_100_000}End."
}
LOW_QUALITY_DOCS = {100 + n: "!! ".join(words(90, n)).upper() for n in range(20)}
EXACT_DUPLICATES = {-1: CLEAN_DOCS[1], -2: CLEAN_DOCS[1]}
NEAR_DUPLICATES = {
    200: edited(CLEAN_DOCS[2], 1, 0),
    201: CLEAN_DOCS[3].replace(". ", ".\n", 1),
}
CONTAMINATED_DOCS = {300: f"{make_prose(60, 300)} {BENCHMARK_ITEM}"}
EDGE_CASE_ROWS = [
    (4, CLEAN_DOCS[4]),
    (None, make_prose(100, 400)),
    (-3, None),
    (401, ""),
]


def write_tables(spark, folder: str, rows: list[tuple]) -> str:
    docs = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text")}
    )
    labels = [(n, 1) for n in (*range(32), 59, 401)] + [(n, 0) for n in range(100, 110)]
    with_clashing_columns(docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | EXACT_DUPLICATES
            | NEAR_DUPLICATES
            | CONTAMINATED_DOCS
        ).items(),
        *EDGE_CASE_ROWS,
    ]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("corpus")), rows)
    corpus_pipeline.run(spark, folder, f"{folder}/output")
    return folder


def test_each_stage_removes_only_expected_documents(spark, folder):
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES,
        [
            LOW_QUALITY_DOCS,
            {*EXACT_DUPLICATES, -3},
            NEAR_DUPLICATES,
            CONTAMINATED_DOCS,
            (),
        ],
    ):
        output_df = read_output(spark, f"{folder}/output/{name}")
        assert {row.doc_id for row in input_df.collect()} ^ {
            row.doc_id for row in output_df.collect()
        } == set(removed_ids)
        assert (
            name == "packing"
            or output_df.dtypes == input_df.dtypes
            and output_df.exceptAll(input_df).isEmpty()
        )
        input_df = output_df
    first_part_ids = [row.doc_id for row in output_df.filter("part = 0").collect()]
    assert sorted(first_part_ids, key=str) == sorted([*CLEAN_DOCS, 401, None], key=str)
    assert output_df.filter("doc_id = 59").agg(F.sum("n_tokens")).first()[0] > 1_400_000


def test_rerun_skips_completed_stages(spark, folder, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, folder, f"{folder}/output")
        .filter("part = 0")
        .count()
        == len(CLEAN_DOCS) + 2
    )
    with pytest.raises(AnalysisException, match="elsewhere/documents"):
        corpus_pipeline.run(spark, f"{folder}/elsewhere", f"{folder}/output")


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, str(tmp_path), [])).isEmpty()
