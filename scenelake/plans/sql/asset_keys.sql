SELECT
    id,
    list_sort(list_distinct(flatten(list(map_keys(assets))))) AS available_asset_keys,
    len(available_asset_keys)::INTEGER AS n_assets
FROM scene_catalog
GROUP BY id
