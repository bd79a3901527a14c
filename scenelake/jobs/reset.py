"""Truncate the scene catalog and ingestion log before processing a new AOI."""

from collections.abc import Sequence

from scenelake.sources.lake import INGESTION_LOG, SCENE_CATALOG, Lake

CONFIRMATION_PHRASE = "EMPTY THE TABLES"


class ResetNotConfirmed(RuntimeError):
    """Raised when a reset is requested without the confirmation phrase."""


def reset_tables(
    lake: Lake,
    confirm: str = "",
    tables: Sequence[str] = (SCENE_CATALOG, INGESTION_LOG),
) -> list[str]:
    """Truncate the given tables if they exist, preserving their schemas, and return the names of those truncated.

    By default, the catalog and log are reset together. Stored archives are not deleted; a later run
    that needs one verifies it instead of downloading it again.
    """
    if confirm != CONFIRMATION_PHRASE:
        raise ResetNotConfirmed(
            f"Confirm with {CONFIRMATION_PHRASE!r} to empty {', '.join(tables)}"
        )
    lake.create_schema()
    existing_tables = [table for table in tables if lake.exists(table)]
    for table in existing_tables:
        lake.truncate(table)
    return existing_tables
