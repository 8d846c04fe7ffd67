"""DuckDB SQL equivalents of the `catalog` jobs."""

from tilekin.plans.inputs_sql import CATALOG, is_valid

MOMENTS = """
    count(*) AS tile_count, sum(value) / count(*) AS mean,
    sqrt(count(*) * sum(value * value) - sum(value) * sum(value)) / count(*) AS std"""

FEATURE_ROWS = """
    SELECT tile_id, scene_id, unnest(range(4900))::INT AS pos, unnest(features) AS value FROM"""

_STATS = f"""
    WITH {CATALOG},
    feature_rows AS ({FEATURE_ROWS} tiles),
    overall AS (SELECT pos, {MOMENTS} FROM feature_rows GROUP BY ALL),
    by_scene AS (SELECT scene_id, pos, {MOMENTS} FROM feature_rows GROUP BY ALL)"""

_Z_SCORES = "list(if(std > 0, (value - mean) * (1 / std), 0) ORDER BY pos) AS z"

VECTOR_AUDIT = f"""
    SELECT tile_id, count(*) AS copies, len(features)::INT AS feature_count,
           CASE WHEN features IS NULL THEN 'missing'
                WHEN len(features) != 4900 THEN 'bad_length'
                WHEN list_count(features) != 4900 THEN 'null_value'
                WHEN NOT {is_valid("features")} THEN 'bad_value'
                WHEN list_distinct(features) = [0] THEN 'flat'
                ELSE 'ok' END AS status
    FROM tile_vectors GROUP BY ALL"""

SORTED_TILE_CATALOG = f"""
    WITH {CATALOG}
    SELECT tile_id, row_number() OVER (ORDER BY tile_id) AS sort_no,
           features[:3] AS first_features, features[-3:] AS last_features
    FROM tiles"""

FEATURE_STATS = f"{_STATS} SELECT * FROM overall"

SCENE_FEATURE_STATS = f"""{_STATS}
    SELECT scene_id, tile_count, list(mean ORDER BY pos) AS means, list(std ORDER BY pos) AS stds
    FROM by_scene GROUP BY ALL"""

STANDARDIZED_VECTORS = f"""{_STATS}
    SELECT tile_id, {_Z_SCORES} FROM feature_rows JOIN overall USING (pos) GROUP BY ALL"""

SCENE_STANDARDIZED_VECTORS = f"""{_STATS}
    SELECT tile_id, scene_id, {_Z_SCORES}
    FROM feature_rows JOIN by_scene USING (scene_id, pos) GROUP BY ALL"""
