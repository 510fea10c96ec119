"""Run parameters of the atlas, with the defaults the published atlas uses."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Display groups of the catalog, in the order the map client lists them.
DISPLAY_GROUPS = ("cetacean", "shark", "seal", "fish", "seabird", "other")

# Web Mercator latitude limit (degrees) of the basemap the tiles overlay.
MERCATOR_LAT_LIMIT = 85.05112878

# Temperature colour ramp: stop temperature (degrees C) and its R, G, B.
COLOR_RAMP = (
    (-2.0, 49, 54, 149),
    (4.0, 69, 117, 180),
    (10.0, 116, 173, 209),
    (15.0, 171, 217, 233),
    (20.0, 254, 224, 144),
    (26.0, 244, 109, 67),
    (30.0, 165, 0, 38),
)


@dataclass(frozen=True)
class AtlasParams:
    """Knobs shared by every job; defaults reproduce the published atlas."""

    start_year: int = 2015
    as_of: dt.date = dt.date(2016, 12, 31)
    cells_per_degree: int = 10
    day_stride: int = 3
    sst_valid_min: float = -2.5
    sst_valid_max: float = 40.0
    niche_levels: tuple[float, ...] = (0.1, 0.9)
    quantile_levels: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9)
    fill_rounds: int = 6
    raster_width: int = 1536
    raster_height: int = 1536
    supersample: int = 4
    temp_min: float = -2.0
    temp_max: float = 30.0
    density_grid_precision: int = 3
    groups: tuple[str, ...] = field(default=DISPLAY_GROUPS)

    @property
    def start_month(self) -> str:
        return f"{self.start_year:04d}-01"

    @property
    def end_month(self) -> str:
        return f"{self.as_of.year:04d}-{self.as_of.month:02d}"

    @property
    def grid_precision_label(self) -> str:
        return str(1 / self.cells_per_degree)
