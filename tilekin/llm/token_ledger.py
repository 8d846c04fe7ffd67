"""Incrementally maintain token totals by source, language and tokenizer version.

Each batch of changes is converted to signed journal entries: positive for a document's new counts and
negative for its previous ones. Totals are additive, so the new totals are the old totals plus the batch's
entries. Stored text is never reread or retokenized.

Each commit writes a new directory containing its journal entries and, last, the updated totals. Commits are
atomic and idempotent: one takes effect only once its totals are complete, so a failed commit changes
nothing, and an already committed batch id is skipped. Periodically, a commit also writes a compacted
snapshot (`balance`) of all entries so far, which limits how much of the journal must be scanned. A ledger
supports only one writer at a time.
"""

import functools
import hashlib
import itertools
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    grouping_id,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tilekin.llm.corpus import text_or_empty
from tilekin.llm.tokens import Tokenizer
from tilekin.operators.skew import broadcast_if_small
from tilekin.session import materialize_as_table
from tilekin.sources import filesystem
from tilekin.sources.outputs import writer_options

GROUPS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_tokens", "n_bytes")

_COMMITS_PER_BALANCE = 32
_TOTALS = "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint, n_bytes bigint"
_JOURNAL = f"doc_id bigint, {_TOTALS}"


def count_tokens(docs: DataFrame, *tokenizers: Tokenizer) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer`, `n_tokens` and `n_bytes` for each row and tokenizer."""
    counts = (
        docs.select(
            "doc_id",
            "source",
            "lang",
            lit(tokenizer.version).alias("tokenizer"),
            tokenizer.token_count().alias("n_tokens"),
            octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        )
        for tokenizer in tokenizers
    )
    return functools.reduce(DataFrame.union, counts)


class TokenLedger(NamedTuple):
    """A token ledger stored in `folder`, which need not exist yet."""

    spark: SparkSession
    folder: str

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch exactly once; return False if it was already committed.

        The `doc_id`s in `deleted` are removed for all tokenizers; unknown ids are ignored. Each row of
        `counts` (see `count_tokens`) is then upserted by document and tokenizer, including its source and
        language. Among duplicate rows for a document and tokenizer, the one with the most tokens is kept.
        A null source or language forms its own group, and a null count is treated as 0. Rows with a null
        id are always inserted and can never be updated. Other columns are ignored.
        """
        commits = self._commits()
        batch_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()
        if batch_hash in commits:
            return False
        entries = self._read(_JOURNAL, [])
        journal = self._journal(list(commits.values()))
        if counts is not None:
            entries = materialize_as_table(
                _deduplicate_counts(counts).to(entries.schema)
            )
        changed_keys = entries.select("doc_id", "tokenizer")
        if deleted is not None:
            changed_keys = changed_keys.union(deleted.select("doc_id", lit(None)))
        if commits:
            entries = entries.unionByName(
                _build_reversal_entries(journal, changed_keys)
            )

        commit_dir = f"{self.folder}/{len(commits):09}-{batch_hash}-{uuid.uuid4().hex}"
        entries.write.parquet(f"{commit_dir}/journal")
        changes = self._read(_JOURNAL, [f"{commit_dir}/journal"])
        if (len(commits) + 1) % _COMMITS_PER_BALANCE == 0:
            _aggregate_net_totals(
                journal.union(changes), "doc_id", *GROUPS
            ).write.parquet(f"{commit_dir}/balance")
        totals = _aggregate_net_totals(
            self.totals().union(changes.drop("doc_id")), *GROUPS
        )
        totals.write.options(**writer_options(totals)).parquet(f"{commit_dir}/totals")
        return True

    def totals(self) -> DataFrame:
        """Return `n_documents`, `n_tokens` and `n_bytes` for every non-empty group."""
        return self._read(
            _TOTALS,
            [f"{commit_dir}/totals" for commit_dir in self._commits().values()][-1:],
        )

    def rollup(self) -> DataFrame:
        """Return the totals with subtotals per tokenizer. `level` distinguishes subtotals from null groups."""
        level = array(*map(lit, ("source_lang", "source", "lang", "all")))[
            grouping_id().cast("int")
        ]
        grouping_sets = [
            ["tokenizer", *columns]
            for columns in (["source", "lang"], ["source"], ["lang"], [])
        ]
        grouped = self.totals().groupingSets(
            grouping_sets, "tokenizer", "source", "lang"
        )
        return grouped.agg(
            level.alias("level"), *(F.sum(name).alias(name) for name in MEASURES)
        )

    def follow(self, changes: DataFrame, *tokenizers: Tokenizer) -> DataStreamWriter:
        """Commit each micro-batch of a document change stream with `is_delete` and an increasing `change_id`."""

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            # Changes with a null document id never supersede each other, so each gets its own group.
            null_id_key = when(isnull("doc_id"), col("change_id"))
            deduplicated = batch.groupBy("doc_id", null_id_key).agg(
                max_by(struct("*"), "change_id").alias("change")
            )
            latest = materialize_as_table(deduplicated.select("change.*"))
            counts = count_tokens(latest.filter("is_delete IS NOT TRUE"), *tokenizers)
            self._replace(spark=batch.sparkSession).commit(
                f"stream-{batch_id}", counts, latest.filter("is_delete")
            )

        return changes.writeStream.foreachBatch(commit_batch).option(
            "checkpointLocation", f"{self.folder}/stream"
        )

    def _commits(self) -> dict[str, str]:
        """Return the directory of each completed commit, keyed by batch id hash, oldest first."""
        dir_names = sorted(
            name
            for name in filesystem.list_child_names(self.spark, self.folder)
            if name[0].isdigit()
        )
        completed = []
        for _, version_dirs in itertools.groupby(
            dir_names, lambda name: name.partition("-")[0]
        ):
            attempts = list(version_dirs)
            # A version must complete before the next starts, so an older version's only attempt needs no check.
            if len(attempts) > 1 or attempts[-1] == dir_names[-1]:
                attempts = [name for name in attempts if self._is_finished(name)]
            completed += attempts
        return {name.split("-")[1]: f"{self.folder}/{name}" for name in completed}

    def _is_finished(self, dir_name: str) -> bool:
        return filesystem.exists(
            self.spark, f"{self.folder}/{dir_name}/totals/_SUCCESS"
        )

    def _journal(self, commit_dirs: list[str]) -> DataFrame:
        """Read the latest snapshot and all later entries, which sum to each document's current counts."""
        num_compacted = len(commit_dirs) - len(commit_dirs) % _COMMITS_PER_BALANCE
        snapshot_paths = [
            f"{commit_dir}/balance" for commit_dir in commit_dirs[:num_compacted][-1:]
        ]
        return self._read(
            _JOURNAL,
            snapshot_paths
            + [f"{commit_dir}/journal" for commit_dir in commit_dirs[num_compacted:]],
        )

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    entries = counts.select("doc_id", *GROUPS, "n_tokens", "n_bytes").fillna(
        0, ["n_tokens", "n_bytes"]
    )
    max_entry = F.max(struct("n_tokens", "n_bytes", "source", "lang")).alias("entry")
    # Rows with a null id are grouped by source and language instead, and summed.
    null_id_key = when(isnull("doc_id"), struct("source", "lang")).alias("nameless")
    grouped = entries.groupBy("doc_id", "tokenizer", null_id_key).agg(
        max_entry,
        count("*").alias("rows"),
        F.sum("n_tokens").alias("tokens"),
        F.sum("n_bytes").alias("bytes"),
    )
    return grouped.selectExpr(
        "doc_id",
        "entry.source",
        "entry.lang",
        "tokenizer",
        "nvl2(doc_id, 1, rows) AS n_documents",
        "nvl2(doc_id, entry.n_tokens, tokens) AS n_tokens",
        "nvl2(doc_id, entry.n_bytes, bytes) AS n_bytes",
    )


def _build_reversal_entries(journal: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Build entries that negate the current counts of `changed_keys`. A null tokenizer matches all tokenizers."""
    changed_docs = changed_keys.groupBy("doc_id").agg(
        collect_set("tokenizer").alias("revised"),
        expr("any(tokenizer IS NULL) AS deleted"),
    )
    changed_docs = materialize_as_table(changed_docs)
    # The range filter is pushed down to the scan, so a batch of new, higher ids reads no journal rows.
    in_range = journal.filter(
        col("doc_id").between(
            *changed_docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        )
    )
    affected = in_range.join(broadcast_if_small(changed_docs), "doc_id")
    current = _aggregate_net_totals(
        affected.filter("deleted OR array_contains(revised, tokenizer)"),
        "doc_id",
        *GROUPS,
    )
    return current.withColumns({name: -col(name) for name in MEASURES})


def _aggregate_net_totals(entries: DataFrame, *by: str) -> DataFrame:
    return (
        entries.groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .filter("n_documents != 0")
    )
