"""SQL expressions that build a scene header from the product and tile metadata in a provider's archive."""

# The provider identifies each band by its index in this sequence.
BAND_IDS = (
    "B01",
    "B02",
    "B03",
    "B04",
    "B05",
    "B06",
    "B07",
    "B08",
    "B8A",
    "B09",
    "B10",
    "B11",
    "B12",
)

_PRODUCT_SCHEMA = """General_Info struct<
    Product_Info:struct<PROCESSING_BASELINE:string>,
    Product_Image_Characteristics:struct<
        Special_Values:array<struct<SPECIAL_VALUE_TEXT:string,SPECIAL_VALUE_INDEX:int>>,
        QUANTIFICATION_VALUES_LIST:struct<BOA_QUANTIFICATION_VALUE:struct<_VALUE:int,_unit:string>>,
        BOA_ADD_OFFSET_VALUES_LIST:struct<BOA_ADD_OFFSET:array<struct<_VALUE:int,_band_id:int>>>>>,
    _corrupt_record string"""
_TILE_SCHEMA = """Geometric_Info struct<Tile_Geocoding:struct<
    HORIZONTAL_CS_CODE:string,
    Size:array<struct<_resolution:int,NROWS:int,NCOLS:int>>,
    Geoposition:array<struct<_resolution:int,ULX:double,ULY:double,XDIM:double>>>>"""


def parse_product(xml: str) -> str:
    """Parse the header fields from a provider's product metadata XML; null for any other format."""
    return f"from_xml(IF(contains({xml}, 'BOA_QUANTIFICATION_VALUE'), {_strip_namespace_prefixes(xml)}, NULL), '{_PRODUCT_SCHEMA}')"


def parse_tile(xml: str) -> str:
    """Parse the geocoding from a provider's tile metadata XML."""
    return f"from_xml({_strip_namespace_prefixes(xml)}, '{_TILE_SCHEMA}').Geometric_Info.Tile_Geocoding"


def build_header_xml(product: str) -> str:
    """Build the compact header XML (a few hundred bytes) from parsed product metadata, keying offsets by band name."""

    def format_entries(entries: str, template: str, name: str, value: str) -> str:
        return f"array_join(transform(nvl({entries}, array()), e -> printf('{template}', {name}, {value})), '')"

    image_info = f"{product}.General_Info.Product_Image_Characteristics"
    band = f"get(array({', '.join(map(repr, BAND_IDS))}), e._band_id)"
    offsets = f"{image_info}.BOA_ADD_OFFSET_VALUES_LIST.BOA_ADD_OFFSET"
    special_values = f"{image_info}.Special_Values"
    return f"""IF({product}._corrupt_record IS NULL, concat(
        '<product><baseline>', nvl({product}.General_Info.Product_Info.PROCESSING_BASELINE, ''),
        '</baseline><radiometry><quantification unit="none">',
        {image_info}.QUANTIFICATION_VALUES_LIST.BOA_QUANTIFICATION_VALUE._VALUE, '</quantification>',
        {format_entries(special_values, '<special name="%s">%d</special>', 'e.SPECIAL_VALUE_TEXT', 'e.SPECIAL_VALUE_INDEX')},
        {format_entries(offsets, '<offset band="%s">%d</offset>', band, 'e._VALUE')},
        '</radiometry></product>'), NULL)"""


def build_header_grids(tile: str, images: str) -> str:
    """Build a grid for each of ``images`` (band, resolution_m) from the tile geocoding at its resolution."""
    size, position = (
        f"get(filter({tile}.{field}, entry -> entry._resolution = image.resolution_m), 0)"
        for field in ("Size", "Geoposition")
    )
    return f"""transform(IF({tile} IS NULL, NULL, {images}), image -> struct(
        image.band AS band, image.resolution_m AS resolution_m,
        try_cast(substring_index({tile}.HORIZONTAL_CS_CODE, ':', -1) AS int) AS epsg,
        {position}.ULX AS origin_x, {position}.ULY AS origin_y, {position}.XDIM AS pixel_size,
        {size}.NCOLS AS width, {size}.NROWS AS height))"""


def _strip_namespace_prefixes(xml: str) -> str:
    """Strip namespace prefixes from element names, since they vary between format versions."""
    return rf"regexp_replace({xml}, r'<(/?)[\w.-]+:', '<$1')"
