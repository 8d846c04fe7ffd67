"""DuckDB reference queries for the output of the `catalog` streaming jobs once all input is processed."""

from tilekin.plans.inputs_sql import CATALOG, digest
from tilekin.plans.maintenance_sql import MERGED_INDEX

STREAM_BUCKET_SIZES = f"""
    WITH {MERGED_INDEX} SELECT band, bucket, count(*) AS tile_count FROM merged_entries GROUP BY ALL"""

STREAM_REPEATED_TILES = f"""
    WITH {CATALOG}
    SELECT {digest("features")} AS digest, count(*) AS tile_count, min(created_at) AS first_seen,
           max(created_at) AS last_seen, first(tile_id ORDER BY created_at, tile_id) AS first_tile_id
    FROM tiles GROUP BY features"""
