"""Scalar column helpers shared by the effort, zone and vessel jobs.

All of them build Spark expressions (no Python per row).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January first.
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
              "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def bin_to_degrees(col: str | Column) -> Column:
    """Tenths of a degree to degrees (division, so boundary values stay exact)."""
    c = F.col(col) if isinstance(col, str) else col
    return c / F.lit(10.0)


def month_start(year: str | Column = "year", month: str | Column = "month") -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.make_date(y, m, F.lit(1))


def quarter_of(month: str | Column = "month") -> Column:
    m = F.col(month) if isinstance(month, str) else month
    return ((m - 1) / 3).cast("int") + 1


def month_abbr(month: str | Column = "month") -> Column:
    m = F.col(month) if isinstance(month, str) else month
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_ABBR]), m.cast("int"))


def is_post(year: str | Column = "year", cutoff: int = 2015) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    return y >= F.lit(cutoff)


def has_flag(mmsi: str | Column = "mmsi", prefix: str = "529") -> Column:
    """True when the vessel id written in decimal starts with the flag code."""
    m = F.col(mmsi) if isinstance(mmsi, str) else mmsi
    return m.cast("string").startswith(prefix)


def flag_code(mmsi: str | Column = "mmsi") -> Column:
    """First three digits of a nine-digit id, else 'invalid'."""
    m = F.col(mmsi) if isinstance(mmsi, str) else mmsi
    return F.when(m.between(100000000, 999999999),
                  F.substring(m.cast("string"), 1, 3)).otherwise(F.lit("invalid"))


def disc_radius(area_km2: str | Column, lat: str | Column) -> Column:
    """Radius in degrees of a disc round in degrees whose nominal area is ``area_km2``."""
    a = F.col(area_km2) if isinstance(area_km2, str) else area_km2
    y = F.col(lat) if isinstance(lat, str) else lat
    return F.sqrt(a / F.lit(math.pi)) / (F.cos(F.radians(y)) * F.lit(111.32))


def label(*cols: str | Column, sep: str = "_") -> Column:
    """Composite text key; a missing part is written as NA."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("NA"))
             for c in cols]
    return F.concat_ws(sep, *parts)


def keep_in(col: str | Column, values, negate: bool = False) -> Column:
    """Membership in a literal list; the negation keeps NULLs (they are not in the list)."""
    c = F.col(col) if isinstance(col, str) else col
    member = c.isin(list(values))
    return ~F.coalesce(member, F.lit(False)) if negate else member


@dataclass(frozen=True)
class Box:
    """A longitude/latitude box in degrees.

    Ordinary boxes include their ends. When ``west > east`` the box crosses the
    antimeridian: longitudes east of ``west`` or west of ``east`` are kept, and
    both longitude ends are excluded.
    """

    west: float
    south: float
    east: float
    north: float

    @property
    def crosses_antimeridian(self) -> bool:
        return self.west > self.east

    def bins_predicate(self, lon_bin: str = "lon_bin", lat_bin: str = "lat_bin") -> Column:
        """The box as integer-bin bounds, so Parquet can skip row groups."""
        lat = F.col(lat_bin)
        lat_ok = lat.between(math.ceil(self.south * 10 - 1e-9), math.floor(self.north * 10 + 1e-9))
        lon = F.col(lon_bin)
        if self.crosses_antimeridian:
            lon_ok = (lon > math.floor(self.west * 10 + 1e-9)) | (lon < math.ceil(self.east * 10 - 1e-9))
        else:
            lon_ok = lon.between(math.ceil(self.west * 10 - 1e-9), math.floor(self.east * 10 + 1e-9))
        return lat_ok & lon_ok


# Preset regions of the effort analyses.
GALAPAGOS = Box(-100.0, -8.0, -80.0, 8.0)
MEXICAN_PACIFIC = Box(-120.0, 15.0, -108.0, 22.0)
ANTIMERIDIAN = Box(170.0, -15.0, -145.0, 10.0)
