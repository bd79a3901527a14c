"""Explicit schemas for the lake's tables. Schema inference is never used."""

ASSETS_TYPE = (
    "map<string,struct<href:string,type:string,title:string,roles:array<string>>>"
)
CHECKSUMS_TYPE = "array<struct<algorithm:string,value:string>>"
GRIDS_TYPE = (
    "array<struct<band:string,resolution_m:int,epsg:int,origin_x:double,origin_y:double,"
    "pixel_size:double,width:int,height:int>>"
)

AOIS = (
    "aoi_id string, bbox array<double>, geometry string, start_date date, end_date date"
)

STAC_PAGES = "page_id bigint, fetched_at timestamp, body string"

SCENE_CATALOG = f"""
    id string, type string, stac_version string, collection string, bbox array<double>,
    geometry string, properties map<string,string>, assets {ASSETS_TYPE},
    acquisition_time timestamp, cloud_cover double, ingested_at timestamp, source_catalog string,
    aoi_id string"""

ODATA_PRODUCTS = f"""
    product_id string, name string, content_length bigint, checksum {CHECKSUMS_TYPE}, hit_rank int"""

SCENE_ARCHIVES = "product_id string, content binary"

PROVIDER_FAULTS = (
    "product_name string, attempt int, stage string, http_status int, message string"
)

INGESTION_LOG = """
    product_name string, checksum string, tile_id string, acquisition_date string, status string,
    error_message string, file_size_bytes bigint, storage_path string,
    ingestion_started_at timestamp, ingestion_completed_at timestamp, aoi_id string,
    run_id string"""

SIDECAR = f"""
    product_name string, collection string, tile_id string, acquisition_time timestamp,
    bbox array<double>, odata_product_id string, content_length_bytes bigint,
    checksum {CHECKSUMS_TYPE}, downloaded_bytes bigint, downloaded_md5 string,
    source_catalog_stac string, source_catalog_odata string, storage_backend string,
    ingested_at timestamp"""

STORED_FILES = "file_path string, size_bytes bigint, modified_at timestamp"

SCENE_HEADERS = f"""
    product_name string, tile_id string, acquisition_time timestamp, cloud_cover double,
    metadata_xml string, grids {GRIDS_TYPE}"""

BAND_BLOCKS = """
    product_name string, tile_id string, band string, resolution_m int, row0 int, col0 int,
    height int, width int, pixels array<int>, decoded_at timestamp"""

SCENE_QA = """
    product_name string, aoi_id string, config_hash string, status string, error_message string,
    pixel_window struct<row0:int,col0:int,height:int,width:int>, resolution_m int,
    offsets map<string,int>, baseline string, valid_fraction double, invalid_fraction double,
    band_means map<string,double>, processed_at timestamp"""

FIELD_SOUNDINGS = """
    sounding_id bigint, lon double, lat double, measured_at timestamp, resistivity_ohm_m double"""

CATALOG_REPLIES = "aoi_id string, year_month string, link string, attempt int, http_status int, body string"

ARIDITY_LABELS = (
    "product_name string, row0 int, col0 int, height int, width int, labels array<int>"
)

TABLES = {
    "aois": AOIS,
    "stac_pages": STAC_PAGES,
    "scene_catalog": SCENE_CATALOG,
    "odata_products": ODATA_PRODUCTS,
    "scene_archives": SCENE_ARCHIVES,
    "provider_faults": PROVIDER_FAULTS,
    "ingestion_log": INGESTION_LOG,
    "stored_files": STORED_FILES,
    "scene_headers": SCENE_HEADERS,
    "band_blocks": BAND_BLOCKS,
    "scene_qa": SCENE_QA,
    "field_soundings": FIELD_SOUNDINGS,
    "catalog_replies": CATALOG_REPLIES,
    "aridity_labels": ARIDITY_LABELS,
}

# Values of the status column in the ingestion log and the QA table.
SUCCESS = "success"
FAILED_PERMANENT = "failed_permanent"
FAILED_RETRYABLE = "failed_retryable"
