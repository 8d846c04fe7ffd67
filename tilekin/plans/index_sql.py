"""DuckDB SQL reference queries for the `index` jobs."""

from tilekin.plans.inputs_sql import (
    CATALOG,
    INDEX,
    bands,
    digest,
    hex_to_bytes,
    signature,
)

_COLLISIONS = f"""
    WITH {INDEX},
    collisions AS (
        SELECT a.tile_id AS probe_id, b.tile_id, band, bucket, a.bits = b.bits AS is_equal
        FROM entries a JOIN entries b USING (band, bucket))"""

CHUNK_SIGNATURES = f"WITH {INDEX} SELECT * FROM signed"

SHORT_FIRST_SIGNATURES = f"""
    WITH {CATALOG}
    SELECT tile_id, {signature("features", "38 * ({i}) + greatest({i} - 92, 0)")} AS signature
    FROM tiles"""

DIGEST_SIGNATURES = f"""
    WITH {CATALOG} SELECT tile_id, {hex_to_bytes(digest("features"))} AS signature FROM tiles"""

SIGNATURE_BANDS = f"""
    WITH {INDEX}, counted AS (SELECT *, unnest([4, 3]) AS band_count FROM signed)
    SELECT tile_id, band_count, band, bits AS band_values FROM ({bands("counted", "band_count")})"""

BAND_GROUPS = f"""
    WITH {INDEX}
    SELECT band, array_to_string(bits, '') AS bits, count(*) AS tile_count,
           min(tile_id) AS first_tile_id
    FROM entries GROUP BY ALL"""

BUCKET_INDEX = f"WITH {INDEX} SELECT tile_id, band, bucket FROM entries"

BUCKET_MEMBERS = f"""
    WITH {INDEX}
    SELECT band, bucket, count(*) AS tile_count, list(tile_id ORDER BY tile_id) AS tile_ids
    FROM entries GROUP BY ALL"""

BUCKET_MEMBER_PAGES = f"""
    WITH {INDEX}
    SELECT band, bucket, (place - 1) // 100 AS page, list(tile_id ORDER BY place) AS tile_ids
    FROM (SELECT *, row_number() OVER (PARTITION BY band, bucket ORDER BY tile_id) AS place
          FROM entries)
    GROUP BY ALL"""

PROBE_BUCKETS = f"""{_COLLISIONS}
    SELECT probe_id, band, bucket, count(*) AS tile_count, count(*) FILTER (is_equal) AS equal_count
    FROM collisions JOIN probes USING (probe_id) GROUP BY ALL"""

PROBE_CANDIDATE_SETS = f"""{_COLLISIONS}
    SELECT probe_id, count(DISTINCT tile_id) AS candidate_count,
           list(DISTINCT tile_id ORDER BY tile_id) AS candidates
    FROM collisions JOIN probes USING (probe_id) GROUP BY ALL"""

CANDIDATE_COUNTS = f"""{_COLLISIONS}
    SELECT probe_id AS tile_id, count(DISTINCT collisions.tile_id) AS candidate_count,
           candidate_count BETWEEN 10 AND 30 AS in_range
    FROM collisions GROUP BY probe_id"""
