"""DuckDB SQL equivalents of the jobs in `tiles`."""

from tilekin.plans.inputs_sql import grid_feature_ctes, hex_to_bytes, intensity

PACKED_TILES = f"""
    usable AS (
        SELECT DISTINCT ON (tile_id) * FROM raster_tiles
        WHERE channels = 4 AND height > 0 AND width > 0
          AND octet_length(pixels) = height::HUGEINT * width * 4),
    words AS (
        SELECT tile_id, height, width, unnest(range(height * width)) AS place,
               unnest(regexp_extract_all(hex(pixels), '.{{8}}')) AS word
        FROM usable),
    levels AS (
        SELECT *, (place // width)::INT AS y, (place % width)::INT AS x,
               {intensity("s[1]", "s[2]", "s[3]", "s[4]")} AS intensity
        FROM (SELECT *, {hex_to_bytes("word")}::INT[] AS s FROM words)),
    {grid_feature_ctes("levels")}"""

PROBE_CORNER_PIXELS = f"""
    WITH {PACKED_TILES}
    SELECT tile_id, s[1] AS r, s[2] AS g, s[3] AS b, s[4] AS ir
    FROM levels WHERE place = 0 AND tile_id IN (SELECT tile_id FROM probe_tiles)"""

TILE_SCAN_LINES = f"""
    WITH {PACKED_TILES}
    SELECT tile_id, y, unhex(string_agg(word, '' ORDER BY x)) AS line FROM levels GROUP BY ALL"""

TILE_PIXEL_EXPORT = f"""
    WITH {PACKED_TILES}
    SELECT tile_id, count(*) AS pixel_count,
           sum((7 * y::BIGINT + x + 1) * (s[1] + 2 * s[2] + 3 * s[3] + 5 * s[4]))::BIGINT AS checksum
    FROM levels GROUP BY ALL"""

TILE_INTENSITY_GRIDS = f"""
    WITH {PACKED_TILES}
    SELECT tile_id, height, width, list(intensity::SMALLINT ORDER BY place) AS cells
    FROM levels GROUP BY ALL"""

TILE_BLOCK_MEANS = f"""
    WITH {PACKED_TILES}
    SELECT tile_id, height // 50 AS block_height, width // 50 AS block_width,
           list(mean ORDER BY line, col) AS cells
    FROM cells JOIN usable USING (tile_id) GROUP BY ALL"""

TILE_FEATURE_VECTORS = f"""
    WITH {PACKED_TILES}
    SELECT tile_id, scene_id, features FROM featured JOIN usable USING (tile_id)"""
