SELECT
    id,
    CASE WHEN NOT isnan(cloud_cover) THEN cloud_cover END AS cloud_cover,
    assets['B04_10m'].href AS red_band_href,
    assets['B08_10m'].href AS nir_band_href,
    assets['B11_20m'].href AS swir1_band_href,
    assets['B12_20m'].href AS swir2_band_href,
    assets['SCL_20m'].href AS scl_mask_href
FROM scene_catalog
