"""DuckDB reference queries for the output of the `imagery` streaming jobs once all input is processed."""

from tilekin.plans.pixels_sql import PIXEL_ROWS

STREAM_PIXEL_BLOCKS = f"""
    WITH {PIXEL_ROWS} SELECT * EXCLUDE (pixel_count) FROM blocks WHERE pixel_count = 100"""
