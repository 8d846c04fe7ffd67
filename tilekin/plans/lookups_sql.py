"""DuckDB SQL reference queries for the `lookups` jobs that have exact results."""

from tilekin.plans.inputs_sql import INDEX
from tilekin.plans.tiles_sql import PACKED_TILES

_RANGES = f"""
    WITH {INDEX},
    ranges AS (SELECT tile_id, (row_number() OVER (ORDER BY tile_id) - 1) // 32768 AS id_range FROM tiles)"""

STORED_TILE_FETCH = f"""
    WITH {PACKED_TILES}
    SELECT tile_id, scene_id, height, width, md5(pixels) AS pixels_md5
    FROM usable WHERE tile_id IN (SELECT tile_id FROM probe_tiles)"""

BUCKET_MEMBER_RANGES = f"""{_RANGES}
    SELECT band, bucket, id_range, count(*) AS tile_count, list(tile_id ORDER BY tile_id) AS tile_ids
    FROM entries JOIN ranges USING (tile_id) GROUP BY ALL"""

PROBE_CANDIDATE_RANGES = f"""{_RANGES},
    pairs AS (
        SELECT DISTINCT probe_id, b.tile_id
        FROM probes JOIN entries a ON a.tile_id = probe_id JOIN entries b USING (band, bucket))
    SELECT probe_id, id_range, count(*) AS candidate_count, list(tile_id ORDER BY tile_id) AS candidates
    FROM pairs JOIN ranges USING (tile_id) GROUP BY ALL"""
