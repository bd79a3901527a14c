WITH tries AS (
    SELECT DISTINCT product_name, unnest([1, 2, 3]) AS attempt FROM provider_faults
),
endings AS (
    SELECT *, CASE
        WHEN stage IS NULL THEN 'success'
        WHEN stage = 'lookup' AND http_status < 500 THEN 'failed_permanent'
        WHEN attempt = 3 THEN 'failed_retryable'
    END AS status
    FROM tries LEFT JOIN provider_faults USING (product_name, attempt)
)
SELECT
    product_name,
    status,
    attempt AS tries,
    [0, 5, 15][attempt] AS waited_seconds,
    CASE status
        WHEN 'failed_permanent' THEN 'unexpected: ' || left(coalesce(message, ''), 480)
        WHEN 'failed_retryable' THEN left(
            CASE stage WHEN 'lookup' THEN 'OData query' ELSE 'Download' END
            || CASE WHEN http_status >= 500 THEN ' returned ' || http_status
                ELSE ' network error: ' || coalesce(message, '') END,
            500)
    END AS error_message
FROM endings
WHERE status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY attempt) = 1
