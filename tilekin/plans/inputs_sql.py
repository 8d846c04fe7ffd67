"""Shared fragments for the `*_sql` modules, which define the jobs' expected results in DuckDB SQL.

The queries read the input tables as views. They are reference implementations for validating the jobs
on small data, written for clarity rather than scale.
"""


def is_valid(features: str) -> str:
    """Return a SQL predicate that checks for exactly 4,900 values, each -1, 0 or 1."""
    return (
        f"coalesce(len({features}) = 4900 AND list_count({features}) = 4900 "
        f"AND list_min({features}) >= -1 AND list_max({features}) <= 1, false)"
    )


def digest(values: str) -> str:
    """Return SQL for the hex MD5 of a list of -1, 0 and 1 encoded as little-endian 64-bit integers."""
    int64_hex = "['FFFFFFFFFFFFFFFF', '0000000000000000', '0100000000000000'][v + 2]"
    return f"md5(unhex(array_to_string(list_transform({values}, lambda v: {int64_hex}), '')))"


def hex_to_bytes(hex_string: str) -> str:
    """Return SQL that decodes a hex string into a list of integers from 0 to 255."""
    return f"list_transform(regexp_extract_all({hex_string}, '..'), lambda h: ('0x' || h)::SMALLINT)"


def signature(features: str, chunk_start: str = "4900 * ({i}) // 128") -> str:
    """Return SQL for the 128 signature bits, where `chunk_start` gives the zero-based offset of chunk `i`."""
    chunk = (
        f"{features}[{chunk_start.format(i='i')} + 1 : {chunk_start.format(i='i + 1')}]"
    )
    return f"list_transform(range(128), lambda i: ({hex_to_bytes(digest(chunk))}[1] % 2)::SMALLINT)"


def differing(left: str, right: str) -> str:
    """Return SQL for the Hamming distance between two lists."""
    return f"len(list_filter(list_zip({left}, {right}), lambda p: p[1] != p[2]))::INT"


def bands(
    signature_table: str, band_count: str = "4", bucket_count: str = "135"
) -> str:
    """Return a query that explodes `signature_table` into bands, adding `band`, `bits` and `bucket`."""
    width = f"(128 // {band_count})"
    return f"""
        SELECT *, (list_sum({hex_to_bytes(digest("bits"))}) % {bucket_count})::INT AS bucket
        FROM (SELECT *, signature[band * {width} + 1 : (band + 1) * {width}] AS bits
              FROM (SELECT *, unnest(range({band_count}))::INT AS band FROM {signature_table}))"""


def intensity(r: str = "r", g: str = "g", b: str = "b", ir: str = "ir") -> str:
    """Return SQL for the RGB mean weighted by infrared, truncated to an integer."""
    return f"trunc((({r}::DOUBLE + {g} + {b}) / 3) * ({ir}::DOUBLE / 100))::INT"


def step(difference: str) -> str:
    """Return SQL that quantizes a difference to 1 if above 1, -1 if below -1, and 0 otherwise."""
    return f"(CASE WHEN {difference} > 1 THEN 1 WHEN {difference} < -1 THEN -1 ELSE 0 END)::TINYINT"


def grid_feature_ctes(intensity_table: str) -> str:
    """Return the `cells` and `featured` CTEs, built from the intensities and dimensions of complete tiles."""
    return f"""
    cells AS (
        SELECT tile_id, y // (height // 50) AS line, x // (width // 50) AS col,
               sum(intensity)::DOUBLE / count(*) AS mean
        FROM {intensity_table} WHERE height % 50 = 0 AND width % 50 = 0 GROUP BY ALL),
    featured AS (
        SELECT a.tile_id, list({step("b.mean - a.mean")} ORDER BY down, a.line, a.col) AS features
        FROM (SELECT *, unnest([0, 1]) AS down FROM cells) a
        JOIN cells b ON a.tile_id = b.tile_id AND b.line = a.line + down AND b.col = a.col + 1 - down
        GROUP BY a.tile_id)"""


CATALOG = f"""
    tiles AS (SELECT DISTINCT ON (tile_id) * FROM tile_vectors WHERE {is_valid("features")}),
    probes AS (
        SELECT tile_id AS probe_id FROM tiles WHERE tile_id IN (SELECT tile_id FROM probe_tiles))"""

INDEX = f"""{CATALOG},
    signed AS MATERIALIZED (SELECT tile_id, {signature("features")} AS signature FROM tiles),
    entries AS MATERIALIZED ({bands("signed")})"""

CHANGES = f"""
    changes AS (
        SELECT DISTINCT ON (update_id) * FROM vector_updates
        WHERE is_delete OR {is_valid("features")}),
    versions AS (
        SELECT *, false AS is_delete, '-infinity'::TIMESTAMPTZ AS changed_at FROM tiles
        UNION ALL BY NAME SELECT * FROM changes),
    merged AS (
        SELECT * FROM versions
        QUALIFY row_number() OVER (PARTITION BY tile_id ORDER BY changed_at DESC, update_id DESC) = 1
            AND NOT is_delete)"""
