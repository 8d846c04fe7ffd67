"""Jobs that run each operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    posexplode,
    sha1,
    sha2,
    size,
    transform,
)

from tilekin.llm import (
    block_naming,
    decontamination,
    embedding_dedup,
    length_buckets,
    near_duplicates,
    periodic_runs,
    quality,
    secret_scan,
    sharding,
    surrogates,
    warc,
    whitening,
)
from tilekin.llm.corpus import texts_by_id, read_corpus, text_or_empty
from tilekin.llm.parity_sketch import SimilarityConfig
from tilekin.llm.token_ledger import TokenLedger, count_tokens
from tilekin.llm.tokens import Tokenizer
from tilekin.session import materialize_as_table
from tilekin.sources.outputs import resolve_output_folder, publish

SHARDS = 24
SURROGATE_KEY_SETTING = "spark.tilekin.surrogateSecret"


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials.

    Returns the span count for each kind in `secret_scan.SHAPES`, a digest of those spans (`base_sha256`),
    all `spans` formatted as `kind:start:end`, and the `secrets` with their guess costs.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = read_corpus(spark, data_dir, "documents")
    return secret_scan.scan_secrets(docs).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.SHAPES
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.SHAPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        "secrets",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one to keep among its exact duplicates: the one with the largest id."""
    docs = read_corpus(spark, data_dir, "documents")
    digests = texts_by_id(docs).select("doc_id", sha2("text", 256).alias("text_sha256"))
    duplicate_groups = block_naming.find_exact_duplicates(docs).join(digests, "doc_id")
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. Labels in the 20% `held_out` split are excluded from training."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, quality_ranker(docs, read_corpus(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to `archives`, read them back and return each page's record metadata.

    Entries that the reader quarantines are written to the `gaps` table.
    """
    output_dir = resolve_output_folder(spark, output)
    warc.write_warc(read_corpus(spark, data_dir, "pages"), f"{output_dir}/archives")
    payload_columns = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    entries = (
        warc.read_warc(spark, f"{output_dir}/archives")
        .withColumns(payload_columns)
        .drop("payload")
    )
    records, gaps = warc.split_records_and_gaps(materialize_as_table(entries))
    publish(gaps, f"{output_dir}/gaps")
    resolved = warc.resolve_revisits(records, list(payload_columns))
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the benchmark items that each document contains, either verbatim or with substituted values."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes, tokens and rows, keeping duplicates in one shard.

    `law` names the balance guarantee. Repacking for a different shard count may move any row, so
    `grown_shard` (a row's shard after one shard is added) is null.
    """
    docs = read_corpus(spark, data_dir, "documents")
    token_count = Tokenizer.load().token_count()
    sharded = sharding.balance_shards(
        docs, SHARDS, token_count, text_crc32=crc32(text_or_empty())
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "tokens",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in every document, using `spark.tilekin.surrogateSecret` as the key if set."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or None
    pseudonymised = surrogates.replace_personal_data(
        read_corpus(spark, data_dir, "documents"), key
    )
    return pseudonymised.selectExpr(
        "doc_id", "text", "bigint(size(surrogates)) AS n_surrogates", "surrogates"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at Jaccard similarity >= 0.85 over 4-word shingles."""
    docs = read_corpus(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        docs, SimilarityConfig(words=4, threshold=0.85)
    )


def token_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently commit a data directory's token counts to the `ledger`, and return totals and subtotals."""
    ledger = TokenLedger(spark, f"{resolve_output_folder(spark, output)}/ledger")
    counts = count_tokens(read_corpus(spark, data_dir, "documents"), Tokenizer.load())
    ledger.commit(data_dir.rstrip("/"), counts)
    return ledger.rollup()


def padded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 65,536-token training batches, using 16 length buckets that minimise padding."""
    return length_buckets.pack_batches(
        read_corpus(spark, data_dir, "documents"), Tokenizer.load().token_count()
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten every valid embedding to 16 components, using a quantisation grid of 64 steps per unit.

    Returns one row per `vec_id` and 1-based `component`, with the number `n` of distinct grid points, the
    vector's `deviation` and `whitened` coordinate, the component's `explained` variance ratio, and the
    model's `identity_error`.
    """
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(
        vectors, 16, whitening.QuantisationGrid(scale=64, offset=1_000_000)
    )
    coordinates = whitening.whiten(vectors, model).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained)[col("pos")].alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings within each label into connected components at cosine similarity >= 0.98."""
    return embedding_dedup.group_similar_embeddings(
        read_corpus(spark, data_dir, "embeddings"), 0.98, by="label"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and collapse passages that repeat four or more times consecutively within a document."""
    return periodic_runs.find_runs(read_corpus(spark, data_dir, "documents"))


def quality_ranker(docs: DataFrame, labels: DataFrame) -> quality.QualityRanker:
    """Fit a quality ranker on the labels outside the 20% held-out split."""
    return quality.fit_from_labels(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
