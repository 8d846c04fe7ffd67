"""From raw documents to training batches: filter, deduplicate twice, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the `labels`
and `benchmark` tables. Every stage except the last filters rows and preserves all columns.

All stages treat null text as empty, process text without truncation, and return empty output for empty
input. The two deduplication stages keep one row per id and pass through rows with a null id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tilekin.llm import (
    block_naming,
    decontamination,
    length_buckets,
    near_duplicates,
    quality,
)
from tilekin.llm.corpus import read_corpus
from tilekin.llm.jobs import quality_ranker
from tilekin.llm.parity_sketch import SimilarityConfig
from tilekin.llm.tokens import Tokenizer
from tilekin.session import build_session
from tilekin.sources.outputs import (
    Draft,
    read_latest_commit,
    resolve_output_folder,
    read_output,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality ranker."""
    return quality.filter_by_quality(
        docs, quality_ranker(docs, read_corpus(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return block_naming.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of near-duplicates (5-word shingles, 80% similarity)."""
    return near_duplicates.drop_near_duplicates(
        docs, SimilarityConfig(words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with substituted values."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to each sequence of each document."""
    return length_buckets.pack_batches(docs, Tokenizer.load().token_count())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read.

    Tables are written to `output`, which defaults to a new directory under `spark.checkpoint.dir`. Reusing
    the `output` of an interrupted run with the same input resumes after the last completed stage.
    """
    output_dir = resolve_output_folder(spark, output)
    commit = read_latest_commit(spark, output_dir)
    completed_stages = (
        commit.facts["finished"]
        if commit and commit.facts.get("input") == sf_dir
        else []
    )
    docs = (
        commit.table(completed_stages[-1])
        if completed_stages
        else read_corpus(spark, sf_dir, "documents")
    )
    for name, stage in STAGES[len(completed_stages) :]:
        draft = Draft(spark, output_dir)
        docs = draft.write({name: stage(spark, docs, sf_dir)})[name]
        completed_stages.append(name)
        draft.commit(input=sf_dir, finished=completed_stages)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for each stage's table")
    args = parser.parse_args()
    spark = build_session("corpus pipeline", args.data)
    run(spark, args.data, args.output)
    for name, _ in STAGES:
        print(f"{name}: {read_output(spark, f'{args.output}/{name}').count()} rows")


if __name__ == "__main__":
    main()
