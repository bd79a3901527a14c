WITH
-- include: items
SELECT
    page_id,
    item_index,
    id,
    collection,
    coalesce(len(json_keys(item, '$.properties')), 0)::INTEGER AS n_properties,
    coalesce(len(json_keys(item, '$.assets')), 0)::INTEGER AS n_assets
FROM items
