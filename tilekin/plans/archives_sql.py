"""DuckDB SQL equivalents of the `archives` jobs that do not require unzipping."""

ARCHIVE_FOLDER_SCAN = """
    SELECT split_part(file_path, '/', -1) AS scene_id,
           octet_length(file_bytes) AS byte_count, md5(file_bytes) AS content_md5
    FROM scene_archives
    QUALIFY row_number() OVER (PARTITION BY scene_id ORDER BY modified_at DESC, file_path DESC) = 1
        AND byte_count > 0"""
