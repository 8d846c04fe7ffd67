"""DuckDB SQL reference queries for the catalogue jobs in `maintenance`, each a full recomputation."""

from tilekin.plans.catalog_sql import FEATURE_ROWS, MOMENTS
from tilekin.plans.inputs_sql import CATALOG, CHANGES, INDEX, bands, digest, signature

MERGED_INDEX = f"""{INDEX}, {CHANGES},
    merged_signed AS (SELECT tile_id, {signature("features")} AS signature FROM merged),
    merged_entries AS ({bands("merged_signed")})"""

CATALOG_MERGE = f"""
    WITH {CATALOG}, {CHANGES}
    SELECT tile_id, scene_id, update_id, {digest("features")} AS digest FROM merged"""

BUCKET_INDEX_CHANGES = f"""
    WITH {MERGED_INDEX}
    SELECT tile_id, band, a.bucket AS old_bucket, b.bucket AS new_bucket
    FROM entries a FULL JOIN merged_entries b USING (tile_id, band)
    WHERE a.bucket IS DISTINCT FROM b.bucket"""

FEATURE_STATS_REFRESH = f"""
    WITH {CATALOG}, {CHANGES}
    SELECT pos, a.mean AS old_mean, a.std AS old_std, b.mean AS new_mean, b.std AS new_std
    FROM (SELECT unnest(range(4900))::INT AS pos)
    LEFT JOIN (SELECT pos, {MOMENTS} FROM ({FEATURE_ROWS} tiles) GROUP BY pos) a USING (pos)
    LEFT JOIN (SELECT pos, {MOMENTS} FROM ({FEATURE_ROWS} merged) GROUP BY pos) b USING (pos)"""
