settings AS (
    SELECT *, sha256(
        '{"bands":["B04","B08","B11","B12"],"mask_scl_in_raster":' || mask_scl_in_raster
        || ',"target_resolution_m":' || target_resolution_m || '}'
    ) AS config_hash
    FROM (VALUES (false, 10), (false, 20), (true, 10), (true, 20))
        AS variants(mask_scl_in_raster, target_resolution_m)
)
