"""DuckDB reference queries for the output of the `search` streaming jobs after all input is processed."""

from tilekin.plans.inputs_sql import (
    CATALOG,
    CHANGES,
    INDEX,
    bands,
    differing,
    signature,
)

STREAM_PROBE_ALERTS = f"""
    WITH {INDEX}, {CHANGES},
    arrivals AS (
        SELECT update_id, {signature("features")} AS signature FROM changes WHERE NOT is_delete),
    alerts AS (
        SELECT update_id, probe_id, count(*)::INT AS shared_bands
        FROM probes JOIN entries ON tile_id = probe_id
        JOIN ({bands("arrivals")}) USING (band, bucket) GROUP BY ALL)
    SELECT update_id, probe_id, a.tile_id, shared_bands,
           {differing("a.features", "b.features")} AS differing
    FROM alerts JOIN changes a USING (update_id) JOIN tiles b ON b.tile_id = probe_id"""

STREAM_SEARCH_ANSWERS = f"""
    WITH {INDEX},
    matches AS (
        SELECT DISTINCT a.tile_id, b.tile_id AS match_id
        FROM entries a JOIN entries b USING (band, bits) WHERE a.tile_id != b.tile_id),
    scored AS (
        SELECT m.tile_id, match_id, {differing("a.features", "b.features")} AS changed
        FROM matches m JOIN tiles a USING (tile_id) JOIN tiles b ON b.tile_id = match_id)
    SELECT request_id, coalesce(tile_id IN (SELECT tile_id FROM tiles), false) AS is_known,
           count(match_id) AS match_count, first(match_id ORDER BY changed, match_id) AS best_id,
           min(changed) AS differing
    FROM (SELECT DISTINCT * FROM search_requests) LEFT JOIN scored USING (tile_id)
    GROUP BY request_id, tile_id"""

STREAM_LIVE_SEARCH = f"""
    WITH {CATALOG}, {CHANGES},
    spans AS (
        SELECT tile_id, update_id, features, changed_at AS valid_from,
               lead(changed_at, 1, 'infinity'::TIMESTAMPTZ)
                   OVER (PARTITION BY tile_id ORDER BY changed_at, update_id) AS valid_to
        FROM versions QUALIFY NOT is_delete),
    signed AS (SELECT * EXCLUDE (features), {signature("features")} AS signature FROM spans),
    entries AS ({bands("signed")}),
    known AS (
        SELECT request_id, a.update_id, count(DISTINCT b.tile_id) - 1 AS others
        FROM search_requests JOIN entries a USING (tile_id) JOIN entries b USING (band, bits)
        WHERE requested_at >= greatest(a.valid_from, b.valid_from)
          AND requested_at < least(a.valid_to, b.valid_to)
        GROUP BY ALL)
    SELECT DISTINCT request_id, others IS NOT NULL AS is_known, update_id,
           coalesce(others, 0) AS match_count
    FROM search_requests LEFT JOIN known USING (request_id)"""
