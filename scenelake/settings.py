"""Job parameters. Each class validates its values on construction, before any work starts."""

import hashlib
import json
import math
import re
from dataclasses import asdict, dataclass
from datetime import date

from scenelake.functions.spectral import BANDS

DEFAULT_COLLECTION = "sentinel-2-l2a"
LEVEL_2A = "S2MSI2A"
MAX_CLOUD_COVER = 90.0


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class RetryPolicy:
    """Request retry policy with exponential backoff. ``max_attempts`` includes the first attempt."""

    max_attempts: int = 3
    base_wait_seconds: float = 5

    def __post_init__(self) -> None:
        _require(self.max_attempts >= 1, "max_attempts must be at least 1")
        _require(self.base_wait_seconds >= 0, "base_wait_seconds must not be negative")

    def wait_after(self, attempt: int) -> float:
        """Return the backoff in seconds after the given failed attempt (1-based)."""
        return self.base_wait_seconds * 2 ** (attempt - 1)


@dataclass(frozen=True)
class IngestSettings:
    """Parameters of an ingestion run.

    ``aoi_id`` limits the run to one area of interest (AOI). The log is committed ``batches`` times,
    which limits how many results a crash can lose.
    """

    max_cloud_cover: float = MAX_CLOUD_COVER
    retry: RetryPolicy = RetryPolicy()
    aoi_id: str | None = None
    batches: int = 8

    def __post_init__(self) -> None:
        _require(
            0 <= self.max_cloud_cover <= 100, "max_cloud_cover must be a percentage"
        )
        _require(self.batches >= 1, "batches must be at least 1")


@dataclass(frozen=True)
class ExtractionSettings:
    """The processing level and minimum AOI coverage fraction required to download a scene.

    The cloud cover threshold and AOI filter come from ``ingest``.
    """

    product_type: str = LEVEL_2A
    min_coverage: float = 0.5
    ingest: IngestSettings = IngestSettings()

    def __post_init__(self) -> None:
        _require(bool(self.product_type), "product_type must not be empty")
        _require(
            0 <= self.min_coverage <= 1, "min_coverage must be a share between 0 and 1"
        )


@dataclass(frozen=True)
class RasterSettings:
    """All settings that affect a prepared raster. Changing any of them causes all scenes to be reprocessed."""

    bands: tuple[str, ...] = BANDS
    mask_scl_in_raster: bool = False
    target_resolution_m: int = 10

    def __post_init__(self) -> None:
        _require(
            0 < len(self.bands) == len(set(self.bands)),
            "bands must be distinct, at least one",
        )
        _require(
            all(re.fullmatch(r"B[0-9][0-9A]", band) for band in self.bands),
            "bands must be named like B04 or B8A",
        )
        _require(
            self.target_resolution_m in (10, 20, 60),
            "target_resolution_m is 10, 20 or 60",
        )

    @property
    def config_hash(self) -> str:
        """SHA-256 of the settings as compact JSON with sorted keys."""
        config_json = json.dumps(asdict(self), sort_keys=True, separators=(",", ":"))
        return hashlib.sha256(config_json.encode()).hexdigest()


@dataclass(frozen=True)
class PatchSettings:
    """Patch side length in 10 m pixels, and the maximum fractions of invalid and no-data pixels per patch.

    The spatial holdout uses square districts of ``district_side`` patches per side, sampled with ``split_seed``.
    Smaller districts spread the val and test splits more widely, but lose more patches to buffer zones.
    """

    size: int = 256
    max_invalid: float = 0.2
    max_nodata: float = 1.0
    district_side: int = 64
    split_seed: int = 0

    def __post_init__(self) -> None:
        _require(1 <= self.size <= 512, "size must be between 1 and 512 pixels")
        _require(
            0 <= self.max_invalid <= 1, "max_invalid must be a share between 0 and 1"
        )
        _require(
            0 <= self.max_nodata <= 1, "max_nodata must be a share between 0 and 1"
        )
        _require(self.district_side >= 1, "district_side must be at least 1")

    @property
    def n_pixels(self) -> int:
        return self.size * self.size

    def pixels_within(self, fraction: float) -> int:
        """Return the largest pixel count not exceeding ``fraction`` of a patch, allowing for floating-point error."""
        return math.floor(fraction * self.n_pixels + 1e-9)


@dataclass(frozen=True)
class DatasetSettings:
    """Scene filters and patch settings for a dataset. Both dates are inclusive."""

    start_date: date
    end_date: date
    max_cloud_cover: float = MAX_CLOUD_COVER
    patches: PatchSettings = PatchSettings()

    def __post_init__(self) -> None:
        _require(
            self.start_date <= self.end_date, "start_date must not be after end_date"
        )
        _require(
            0 <= self.max_cloud_cover <= 100, "max_cloud_cover must be a percentage"
        )

    @property
    def months(self) -> list[str]:
        """The calendar months that overlap the date range, as ``yyyy-MM``."""
        first_month, last_month = (
            day.year * 12 + day.month - 1 for day in (self.start_date, self.end_date)
        )
        return [
            f"{index // 12:04d}-{index % 12 + 1:02d}"
            for index in range(first_month, last_month + 1)
        ]
