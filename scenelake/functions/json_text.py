"""SQL expressions that make Spark's JSON parsing stricter and preserve number formats and escapes."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Numbers that the parser reformats when it returns them as text: those with an exponent or
# trailing zeros, very small, large or high-precision values, and negative zero.
_NON_ROUND_TRIP_NUMBER = (
    r"(?:-0|-?(?!0\d)(?:\d++(?:\.\d++)?[eE][-+]?\d++|\d++\.\d+0|0\.000\d++|\d{8,}+\.\d++"
    r"|(?=[\d.]{17})\d++\.\d++))(?=[\s,}\]])"
)
_OTHER_TOKEN = (
    rf'"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_NON_ROUND_TRIP_NUMBER})[-+.\deE]++'
)
# The sentinels are Unicode noncharacters, which are reserved for internal use.
_MARK, _BACKSLASH = "\uffff", "\ufdd0"

_UTC_OFFSET = r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
_RFC_3339 = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?" + _UTC_OFFSET
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_strict(text: str, schema: str) -> str:
    """Parse JSON into a struct of ``value`` and ``whole``, which is true if the entire input is valid.

    The parser stops after the first value, so the text is wrapped in an object whose last field
    is reached only if the input is not truncated and has no trailing content.
    """
    wrapped = f"""concat('{{"value":', {text}, ',"whole":true}}')"""
    return f"from_json({wrapped}, 'value struct<{schema}>, whole boolean', {_STRICT_JSON_OPTIONS})"


def protect_numbers(text: str) -> str:
    """Convert numbers that the parser would reformat into sentinel-prefixed strings."""
    return rf"""regexp_replace({text}, r'\G((?:{_OTHER_TOKEN})*+)({_NON_ROUND_TRIP_NUMBER})', '$1"{_MARK}$2"')"""


def restore_numbers(text: str) -> str:
    """Undo :func:`protect_numbers` in a JSON string or a single parsed value."""
    unquoted = rf"""regexp_replace({text}, '"{_MARK}([^"]*)"|^{_MARK}', '$1')"""
    return f"IF(contains({text}, '{_MARK}'), {unquoted}, {text})"


def protect_escapes(text: str) -> str:
    """Mask optional slash and Unicode escapes, which the parser would not preserve."""
    return rf"regexp_replace({text}, r'(?<!\\)((?:\\\\)*+)\\(?=/|u\p{{XDigit}}{{4}})', '$1{_BACKSLASH}')"


def has_surrogate_escapes(text: str) -> str:
    """Check for surrogate escapes, which the parser emits for every character above U+FFFF."""
    return rf"contains({text}, r'\uD')"


def needs_escape_restoration(parsed: str) -> str:
    return f"(contains({parsed}, '{_BACKSLASH}') OR {has_surrogate_escapes(parsed)})"


def restore_parsed_json(parsed: str) -> str:
    """Restore the original string escaping in an array or object parsed after :func:`protect_escapes`.

    Surrogate escapes added by the parser are decoded by reparsing the value as a single JSON string.
    """
    masked = f"replace({parsed}, repeat(chr(92), 2), '{_BACKSLASH * 2}')"
    masked = rf"regexp_replace({masked}, r'\\(?!uD[89A-F])', '{_BACKSLASH}')"
    quoted = f"""concat('["', replace({masked}, '"', concat(chr(92), '"')), '"]')"""
    return restore_escapes(f"get_json_object({quoted}, '$[0]')")


def restore_escapes(text: str) -> str:
    """Undo :func:`protect_escapes`."""
    return f"replace({text}, '{_BACKSLASH}', chr(92))"


def timestamp(text: str) -> str:
    """Parse an RFC 3339 timestamp; null if invalid.

    The UTC offset is applied manually because Spark only supports offsets up to 18 hours.
    """
    text = f"upper({text})"
    local_time = f"try_cast(regexp_replace({text}, r'{_UTC_OFFSET}', 'Z') AS timestamp)"
    offset = f"IF(endswith({text}, 'Z'), '0:00', right({text}, 6))"
    utc_time = f"{local_time} - try_cast({offset} AS interval hour to minute)"
    return f"IF({text} RLIKE r'{_RFC_3339}', {utc_time}, NULL)"


def number(text: str) -> str:
    """Parse a decimal string as a double; null if invalid. A plain cast would also accept ``NaN`` or ``5d``."""
    return f"IF({text} RLIKE r'{_DECIMAL}', try_cast({text} AS double), NULL)"
