"""DuckDB SQL reference query for the `neighbours` job that does not use embeddings."""

from tilekin.plans.inputs_sql import CATALOG

EXACT_NEAREST_TILES = f"""
    WITH {CATALOG},
    distances AS (
        SELECT probe_id, b.tile_id AS neighbour_id,
               round(list_distance(a.features::DOUBLE[], b.features::DOUBLE[]) ** 2)::INT AS squared
        FROM probes JOIN tiles a ON a.tile_id = probe_id JOIN tiles b ON b.tile_id != probe_id)
    SELECT probe_id,
           (row_number() OVER (PARTITION BY probe_id ORDER BY squared, neighbour_id))::INT AS rank,
           neighbour_id, squared AS squared_distance
    FROM distances QUALIFY rank <= 20"""
