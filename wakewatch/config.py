"""Parameters of the cleaning and detection jobs, with their defaults.

Every operator takes a :class:`Config`; jobs that vary one setting use
``dataclasses.replace(config, ...)``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Earth radii used by the great-circle distance: nautical miles and metres.
EARTH_RADIUS_NM = 3440.065
EARTH_RADIUS_M = 6371000.0

# Placeholder vessel ids that transponders send when unconfigured.
INVALID_MMSI = ("000000000", "111111111", "123456789")
# Navigational statuses kept by ingest.
ALLOWED_NAV_STATUS = ("Under way using engine",)
# Transponder classes of ships (base stations and aids to navigation are dropped).
ALLOWED_MOBILE_TYPES = ("Class A", "Class B")
# Ship types that work alongside other vessels and would raise false alarms.
EXCLUDED_SHIP_TYPES = ("Tug", "Dredging", "Law enforcement", "SAR", "Pilot")

SYMMETRIC = (-1, 0, 1)
ONE_SIDED = (0, 1)


@dataclass(frozen=True)
class Config:
    """Settings of one run.

    centre_lat, centre_lon, radius_nm
        Circular study area (geofence) applied by ingest.
    max_knots
        A ping whose implied speed from its predecessor exceeds this is a GPS jump.
    min_move_deg
        A vessel whose positions never spread this far on either axis is stationary.
    encounter_m
        Two pings of different vessels at most this far apart are a close encounter.
    grid_deg, bucket_s
        Cell size of the reported space-time grid and the minute bucket used to
        thin tracks and to decide which pings are compared.
    time_offsets
        Allowed values of ``bucket_a - bucket_b`` for an encounter, where side A has
        the smaller id: ``(-1, 0, 1)`` (symmetric) or ``(0, 1)`` (one-sided).
    excerpt_s
        Half width of the track excerpt around an event.
    chunk_s
        Per-vessel work is split into chunks of this many seconds so that one busy
        id never lands in a single task.
    search_cell_factor
        Cells of the proximity search are this many times the encounter distance.
    """

    centre_lat: float = 55.225
    centre_lon: float = 14.245
    radius_nm: float = 50.0
    invalid_mmsi: tuple[str, ...] = INVALID_MMSI
    allowed_nav_status: tuple[str, ...] = ALLOWED_NAV_STATUS
    allowed_mobile_types: tuple[str, ...] = ALLOWED_MOBILE_TYPES
    excluded_ship_types: tuple[str, ...] = EXCLUDED_SHIP_TYPES
    max_knots: float = 60.0
    min_move_deg: float = 0.005
    encounter_m: float = 100.0
    grid_deg: float = 0.05
    bucket_s: int = 60
    time_offsets: tuple[int, ...] = SYMMETRIC
    excerpt_s: int = 600
    chunk_s: int = 3600
    search_cell_factor: float = 2.0

    def __post_init__(self) -> None:
        if self.radius_nm < 0 or self.encounter_m <= 0:
            raise ValueError("radius_nm must be >= 0 and encounter_m > 0")
        if self.bucket_s <= 0 or self.chunk_s <= 0 or self.excerpt_s < 0:
            raise ValueError("bucket_s and chunk_s must be positive, excerpt_s >= 0")
        if tuple(self.time_offsets) not in (SYMMETRIC, ONE_SIDED):
            raise ValueError("time_offsets must be (-1, 0, 1) or (0, 1)")
        ncells = 360.0 / self.grid_deg
        if abs(ncells - round(ncells)) > 1e-9:
            raise ValueError("grid_deg must divide 360 so that longitude cells wrap")
        if self.search_cell_factor < 1.0:
            raise ValueError("search_cell_factor must be at least 1")

    @property
    def one_sided(self) -> bool:
        return tuple(self.time_offsets) == ONE_SIDED

    @property
    def lon_cells(self) -> int:
        """Number of longitude cells of the reported grid around the globe."""
        return int(round(360.0 / self.grid_deg))


DEFAULT = Config()
