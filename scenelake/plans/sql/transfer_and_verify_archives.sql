WITH
-- include: hits
, checked AS (
    SELECT
        product_id,
        octet_length(content) AS bytes_written,
        md5(content) AS actual_md5,
        CASE
            WHEN content_length != bytes_written
                THEN 'Size mismatch: expected ' || content_length || ' bytes, got ' || bytes_written
            WHEN expected_md5 != actual_md5
                THEN 'Checksum mismatch: expected MD5 ' || expected_md5 || ', got ' || actual_md5
        END AS error_message
    FROM scene_archives JOIN hits USING (product_id)
)
SELECT product_id, bytes_written, actual_md5, error_message IS NULL AS stored, error_message
FROM checked
