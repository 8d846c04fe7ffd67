"""DuckDB SQL equivalents of the jobs in `pixels`."""

from tilekin.plans.inputs_sql import grid_feature_ctes, intensity, step

PIXEL_ROWS = f"""
    positions AS (
        SELECT tile_id, y, x, count(*) AS copies,
               CASE WHEN r BETWEEN 0 AND 255 AND g BETWEEN 0 AND 255 AND b BETWEEN 0 AND 255
                     AND ir BETWEEN 0 AND 255 THEN {intensity()} END AS intensity
        FROM tile_pixels GROUP BY ALL),
    blocks AS (
        SELECT tile_id, floor(y / 10)::INT AS block_y, floor(x / 10)::INT AS block_x,
               count(*)::INT AS pixel_count, sum(intensity)::DOUBLE / count(*) AS mean_intensity
        FROM positions WHERE intensity IS NOT NULL GROUP BY ALL),
    coverage AS (
        SELECT tile_id, max(y)::BIGINT + 1 AS height, max(x)::BIGINT + 1 AS width,
               sum(copies - 1)::BIGINT AS repeated_rows, count(*) - count(intensity) AS unusable,
               greatest(height, 0) * greatest(width, 0) - count(*) FILTER (least(y, x) >= 0) AS missing,
               unusable = 0 AND missing = 0 AND min(least(y, x)) >= 0
                   AND height % 50 = 0 AND width % 50 = 0 AS is_ready
        FROM positions GROUP BY tile_id)"""

_STEPS = f"""
    WITH {PIXEL_ROWS}
    SELECT a.tile_id, a.block_y, a.block_x, {step("b.mean_intensity - a.mean_intensity")} AS step
    FROM blocks a JOIN blocks b ON a.tile_id = b.tile_id"""

PIXEL_COVERAGE_AUDIT = f"WITH {PIXEL_ROWS} SELECT * FROM coverage"

PIXEL_INTENSITIES = f"WITH {PIXEL_ROWS} SELECT tile_id, y, x, intensity FROM positions"

PIXEL_BLOCK_MEANS = f"WITH {PIXEL_ROWS} SELECT * FROM blocks"

PIXEL_ROW_DIFFERENCES = (
    f"{_STEPS} AND b.block_y = a.block_y AND b.block_x = a.block_x + 1"
)

PIXEL_COL_DIFFERENCES = (
    f"{_STEPS} AND b.block_y = a.block_y + 1 AND b.block_x = a.block_x"
)

PIXEL_FEATURE_VECTORS = f"""
    WITH {PIXEL_ROWS},
    complete AS (SELECT * FROM positions JOIN coverage USING (tile_id) WHERE is_ready),
    {grid_feature_ctes("complete")}
    SELECT * FROM featured"""
