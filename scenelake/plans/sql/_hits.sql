hits AS (
    SELECT
        *,
        lower(list_filter(checksum, lambda entry: upper(entry.algorithm) = 'MD5')[1].value)
            AS expected_md5,
        count(*) OVER (PARTITION BY name) AS n_hits,
        row_number() OVER (PARTITION BY name ORDER BY hit_rank, product_id) AS place
    FROM odata_products
)
