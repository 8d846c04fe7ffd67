"""DuckDB SQL equivalents of the exact (non-approximate) jobs in `tuning`."""

from tilekin.plans.inputs_sql import INDEX, bands, differing
from tilekin.plans.neighbours_sql import EXACT_NEAREST_TILES

_TRIALS = f"""
    WITH {INDEX},
    trials AS (
        SELECT * FROM signed
        JOIN lsh_configs ON band_count BETWEEN 1 AND 128 AND coalesce(bucket_count, 1) > 0),
    keyed AS (
        SELECT config_id, tile_id, band, coalesce(bucket::TEXT, bits::TEXT) AS key
        FROM ({bands("trials", "band_count", "bucket_count")})),
    candidates AS (
        SELECT DISTINCT config_id, probe_id, b.tile_id AS neighbour_id
        FROM probes JOIN keyed a ON a.tile_id = probe_id JOIN keyed b USING (config_id, band, key))"""

LSH_TUNING = f"""{_TRIALS},
    counts AS (
        SELECT config_id, probe_id, count(*) AS candidate_count,
               count(*) BETWEEN 10 AND 30 AS in_range
        FROM candidates GROUP BY ALL)
    SELECT *, config_id = (
        SELECT config_id FROM counts GROUP BY config_id
        ORDER BY count(*) FILTER (in_range) DESC, sum(abs(candidate_count - 20)), config_id
        LIMIT 1) AS is_best
    FROM counts"""

BUCKET_LOAD = f"""{_TRIALS}
    SELECT config_id, band, count(*) AS used_buckets, max(n) AS largest_bucket,
           sum(n * (n - 1) // 2)::BIGINT AS pair_count
    FROM (SELECT config_id, band, key, count(*) AS n FROM keyed GROUP BY ALL) GROUP BY ALL"""

LSH_RECALL = f"""{_TRIALS},
    truth AS ({EXACT_NEAREST_TILES})
    SELECT config_id, probe_id, count(*) - 1 AS retrieved, count(rank)::INT AS found,
           count(rank) / wanted AS recall, count(rank) / nullif(count(*) - 1, 0) AS hit_share
    FROM candidates
    JOIN (SELECT probe_id, count(*) AS wanted FROM truth GROUP BY ALL) USING (probe_id)
    LEFT JOIN truth USING (probe_id, neighbour_id)
    GROUP BY config_id, probe_id, wanted"""

COLLISION_CURVE = f"""
    WITH {INDEX},
    pairs AS (
        SELECT probe_id, candidate_id, {differing("a.features", "b.features")} AS changed
        FROM (SELECT DISTINCT * FROM tile_pairs WHERE probe_id != candidate_id)
        JOIN tiles a ON a.tile_id = probe_id JOIN tiles b ON b.tile_id = candidate_id),
    compared AS (
        SELECT probe_id, candidate_id, changed, sum(32 - {differing("a.bits", "b.bits")}) AS agreed,
               bool_or(a.bits = b.bits) AS equal_band, bool_or(a.bucket = b.bucket) AS collides
        FROM pairs JOIN entries a ON a.tile_id = probe_id
        JOIN entries b ON b.tile_id = candidate_id AND a.band = b.band
        GROUP BY ALL)
    SELECT if(changed = 0, 0, 2 ** floor(log2(changed)))::INT AS differing_from,
           count(*) AS pair_count, sum(agreed) / count(*) AS mean_equal_bits,
           count(*) FILTER (equal_band) AS equal_band_pairs,
           count(*) FILTER (collides) AS candidate_pairs
    FROM compared GROUP BY ALL"""

ADAPTIVE_BAND_SEARCH = f"""
    WITH {INDEX},
    trials AS (SELECT *, unnest(range(1, 65))::INT AS band_count FROM signed),
    keyed AS (SELECT tile_id, band_count, band, bits FROM ({bands("trials", "band_count")}))
    SELECT probe_id, band_count, count(DISTINCT b.tile_id) AS candidate_count,
           candidate_count BETWEEN 10 AND 30 AS in_range
    FROM probes JOIN keyed a ON a.tile_id = probe_id JOIN keyed b USING (band_count, band, bits)
    GROUP BY probe_id, band_count HAVING candidate_count >= 10 OR band_count = 64
    QUALIFY band_count = min(band_count) OVER (PARTITION BY probe_id)"""
