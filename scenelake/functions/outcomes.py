"""SQL expressions that classify and format provider errors and validation failures for the ingestion log.

An error is a ``struct<stage, http_status, message>``; a null status indicates a network error.
"""

from scenelake.functions.names import SAFE_SUFFIX
from scenelake.schemas import FAILED_PERMANENT, FAILED_RETRYABLE

ERROR_SCHEMA = "struct<stage:string,http_status:int,message:string>"
LOOKUP = "lookup"
DOWNLOAD = "download"
UNEXPECTED = "unexpected"

# Logged messages are truncated to these lengths, in characters.
MAX_MESSAGE_LENGTH = 500
MAX_UNEXPECTED_DETAIL_LENGTH = 480

NOT_FOUND_MESSAGE = (
    f"concat('Product not found in OData: ', product_name, '{SAFE_SUFFIX}')"
)
NO_TILE_MESSAGE = "concat('Unable to extract tile_id from: ', product_name)"
NO_TIME_MESSAGE = "concat('Unable to extract acquisition date of: ', product_name)"


def expected_md5(checksums: str) -> str:
    """Return the lowercased value of the first MD5 entry in a provider's checksum list, or null."""
    return f"lower(get(filter({checksums}, entry -> upper(entry.algorithm) = 'MD5'), 0).value)"


def mismatch_message(size: str, md5: str) -> str:
    """Return an error message if ``bytes_written`` or ``actual_md5`` differs from its expected value, else null.

    Size is checked first, and a check whose expected value is null is skipped.
    """
    return f"""CASE
        WHEN {size} != bytes_written
            THEN concat('Size mismatch: expected ', {size}, ' bytes, got ', bytes_written)
        WHEN {md5} != actual_md5
            THEN concat('Checksum mismatch: expected MD5 ', {md5}, ', got ', actual_md5) END"""


def is_permanent_error(error: str) -> str:
    """Check whether an error is non-retryable: a lookup rejected with a status below 500, or an unexpected error."""
    lookup_rejected = f"{error}.stage = '{LOOKUP}' AND {error}.http_status < 500"
    return f"coalesce({error}.stage = '{UNEXPECTED}' OR {lookup_rejected}, false)"


def status_for_error(error: str) -> str:
    """Return the status of a product whose last attempt failed with this error."""
    return (
        f"IF({is_permanent_error(error)}, '{FAILED_PERMANENT}', '{FAILED_RETRYABLE}')"
    )


def format_error_message(error: str) -> str:
    """Format the log message for an error."""
    detail = f"coalesce({error}.message, '')"
    request_type = f"IF({error}.stage = '{LOOKUP}', 'OData query', 'Download')"
    return f"""CASE
        WHEN {is_permanent_error(error)} THEN {unexpected_message(detail)}
        WHEN {error}.http_status >= 500 THEN concat({request_type}, ' returned ', {error}.http_status)
        ELSE left(concat({request_type}, ' network error: ', {detail}), {MAX_MESSAGE_LENGTH}) END"""


def unexpected_message(detail: str) -> str:
    """Format the log message for an error not covered by the retry policy."""
    return f"concat('unexpected: ', left({detail}, {MAX_UNEXPECTED_DETAIL_LENGTH}))"
