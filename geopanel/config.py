"""Parameters of the panel job.

The defaults describe the original study: a 92-day window in late 2023,
a 200 foot radius, three agencies and five excluded complaint types.  Every
job takes a ``PanelParams`` so another window or radius is one argument away.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Agencies whose complaints are kept.
DEFAULT_AGENCIES = ("NYPD", "DOT", "DSNY")

# Complaint types that are excluded (exact, case-sensitive labels).
DEFAULT_EXCLUDED_TYPES = (
    "Encampment",
    "Panhandling",
    "Bike/Roller/Skate Chronic",
    "Snow or Ice",
    "Drug Activity",
)

# Street-name endings that mark a node as not a real intersection
# (case-sensitive suffixes).
EXCLUDED_NAME_SUFFIXES = ("BOUNDARY", "BNDY", "SHORELINE", "FOOTBRIDGE")

# Borough names as the permit feed writes them, and their borough codes.
BOROUGH_CODES = {
    "Manhattan": 1,
    "Bronx": 2,
    "Brooklyn": 3,
    "Queens": 4,
    "Staten Island": 5,
}

# Text columns of the staged complaint table, in feed order.
CASE_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "x_coordinate_state_plane",
    "y_coordinate_state_plane",
    "latitude",
    "longitude",
)

# Text fields of the staged permit table, in feed order.
PERMIT_COLUMNS = (
    "eventid",
    "eventtype",
    "startdatetime",
    "enddatetime",
    "enteredon",
    "eventagency",
    "parkingheld",
    "borough",
    "category",
    "subcategoryname",
)

# Every field a permit feed record may carry.
PERMIT_RECORD_FIELDS = PERMIT_COLUMNS + ("policeprecinct_s",)

# Square feet per acre.
SQFT_PER_ACRE = 43560.0


@dataclass(frozen=True)
class PanelParams:
    """Window, radius and filter lists of one panel run."""

    start: dt.date = dt.date(2023, 8, 1)
    end: dt.date = dt.date(2023, 10, 31)
    radius: float = 200.0
    agencies: tuple[str, ...] = DEFAULT_AGENCIES
    excluded_types: tuple[str, ...] = DEFAULT_EXCLUDED_TYPES
    min_segments: int = 2
    # Grid cell edge of the distance join, in feet; about twice the radius
    # keeps both the per-block cell fan-out and the candidates per cell small.
    cell_size: float = 400.0
    excluded_suffixes: tuple[str, ...] = field(default=EXCLUDED_NAME_SUFFIXES)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


DEFAULT = PanelParams()
