WITH
-- include: listed
,
-- include: hits
SELECT DISTINCT
    product_name,
    coalesce(n_hits, 0) AS n_hits,
    product_id,
    content_length,
    expected_md5,
    CASE WHEN product_id IS NULL THEN 'Product not found in OData: ' || product_name || '.SAFE' END
        AS error_message
FROM listed LEFT JOIN hits ON name = product_name || '.SAFE' AND place = 1
