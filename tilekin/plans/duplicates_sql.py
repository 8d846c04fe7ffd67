"""DuckDB SQL equivalents of the `duplicates` jobs."""

from tilekin.plans.inputs_sql import CATALOG, INDEX, bands, differing, digest, signature
from tilekin.plans.tiles_sql import PACKED_TILES

_LINKS = f"""
    WITH RECURSIVE {INDEX},
    textured AS (SELECT tile_id, scene_id FROM tiles WHERE list_distinct(features) != [0]),
    banded AS (SELECT * FROM textured JOIN entries USING (tile_id)),
    links AS (
        SELECT a.tile_id AS tile_a, b.tile_id AS tile_b, a.scene_id AS scene_a,
               b.scene_id AS scene_b, count(*)::INT AS equal_bands
        FROM banded a JOIN banded b USING (band, bits) GROUP BY ALL),
    reached(origin, tile_id, hops) USING KEY (origin, tile_id) AS (
        SELECT tile_id, tile_id, 0 FROM textured
        UNION ALL
        SELECT DISTINCT r.origin, tile_b, r.hops + 1
        FROM reached r JOIN links ON tile_a = r.tile_id
        ANTI JOIN recurring.reached seen ON seen.origin = r.origin AND seen.tile_id = tile_b)"""

_DIFFERING = differing("a.features", "b.features")

IDENTICAL_TILE_GROUPS = f"""
    WITH {CATALOG}
    SELECT {digest("features")} AS digest, count(*) AS tile_count,
           count(DISTINCT scene_id) AS scene_count, min(tile_id) AS first_tile_id,
           list_distinct(features) = [0] AS is_flat
    FROM tiles GROUP BY features HAVING tile_count > 1"""

NEAR_IDENTICAL_PAIRS = f"""{_LINKS}
    SELECT tile_a, tile_b, equal_bands, {_DIFFERING} AS differing
    FROM links JOIN tiles a ON a.tile_id = tile_a JOIN tiles b ON b.tile_id = tile_b
    WHERE tile_a < tile_b"""

OVERLAPPING_SCENES = f"""{_LINKS}
    SELECT *, (matched_a + matched_b)
              / (SELECT count(*) FROM textured WHERE scene_id IN (scene_a, scene_b)) AS overlap
    FROM (SELECT scene_a, scene_b, count(DISTINCT tile_a) AS matched_a,
                 count(DISTINCT tile_b) AS matched_b
          FROM links WHERE scene_a < scene_b GROUP BY ALL)"""

SIMILAR_TILE_GROUPS = f"""{_LINKS}
    SELECT tile_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""

PROBE_REACH = f"""{_LINKS}
    SELECT probe_id, b.tile_id, hops, {_DIFFERING} AS differing
    FROM probes JOIN reached ON origin = probe_id
    JOIN tiles a ON a.tile_id = probe_id JOIN tiles b ON b.tile_id = reached.tile_id"""

NEW_TILE_MATCHES = f"""
    WITH {INDEX}, {PACKED_TILES},
    new_signed AS (SELECT tile_id, {signature("features")} AS signature FROM featured),
    matches AS (
        SELECT DISTINCT new.tile_id, entries.tile_id AS match_id
        FROM ({bands("new_signed")}) new JOIN entries USING (band, bits)),
    scored AS (
        SELECT m.tile_id, match_id, {_DIFFERING} AS changed
        FROM matches m JOIN featured a USING (tile_id) JOIN tiles b ON b.tile_id = match_id)
    SELECT tile_id, count(match_id) AS match_count,
           first(match_id ORDER BY changed, match_id) AS best_id, min(changed) AS differing
    FROM featured LEFT JOIN scored USING (tile_id) GROUP BY ALL"""
