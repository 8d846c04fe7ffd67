"""Tests comparing successive incremental model refreshes with full refits."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import samples
from tests.brute_force import ExpectedResults
from tests.comparisons import as_rows, assert_refreshed_embeddings
from tilekin.operators import catalog, model_refresh, pca
from tilekin.operators.incremental import open_catalog_table
from tilekin.plans import inputs
from tilekin.session import materialize
from tilekin.sources import filesystem
from tilekin.sources.outputs import read_latest_commit
from tilekin.sources.tables import read_table


def test_successive_refreshes_recover_from_crash_and_process_only_changed_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected = ExpectedResults(awkward_dir)
    model_dir = str(tmp_path)
    updates_df = read_table(spark, awkward_dir, "vector_updates")
    changes_df = materialize(
        catalog.select_valid_changes(updates_df, "scene_id", "vector")
    )
    tiles_df = inputs.materialize_catalog(spark, awkward_dir, "scene_id", "vector")
    model = model_refresh.initialise_model(tiles_df, model_dir)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "create_file", Mock(side_effect=OSError))
        model_refresh.refresh_model(model, changes_df)
    assert read_latest_commit(spark, model_dir).version == model.version

    row_counts, original_product_sums, previous_cutoff = (
        [],
        pca.product_sums,
        samples.day(0),
    )
    monkeypatch.setattr(
        pca,
        "product_sums",
        lambda df: row_counts.append(df.count()) or original_product_sums(df),
    )
    for cutoff in (samples.day(300), samples.day(400)):
        previous_embeddings = dict(
            model.table("embeddings").select("tile_id", "embedding").collect()
        )
        model = model_refresh.refresh_model(
            model, changes_df.filter(col("changed_at") <= cutoff)
        )

        rows = expected.entries | {
            c["tile_id"]: c for c in expected.changes if c["changed_at"] <= cutoff
        }
        vectors = {
            tile_id: np.array(row["features"])
            for tile_id, row in rows.items()
            if not row.get("is_delete")
        }
        changed_ids = {
            tile_id
            for tile_id, row in rows.items()
            if row.get("changed_at", previous_cutoff) > previous_cutoff
        }
        unchanged_ids = sorted(vectors.keys() - changed_ids)
        assert_refreshed_embeddings(
            as_rows(model.table("embeddings").toArrow()),
            previous_embeddings,
            vectors,
            unchanged_ids,
        )
        assert 0 < max(row_counts[-2:]) <= len(changed_ids) < len(unchanged_ids)
        previous_cutoff = cutoff

    recomputed_df = original_product_sums(
        open_catalog_table(spark, model_dir).rows().select("tile_id", "vector").dropna()
    )
    assert model.table("products").exceptAll(recomputed_df).isEmpty()
    assert model_refresh.refresh_model(model, changes_df) is model
