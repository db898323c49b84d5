"""WGS84 geodesy as Spark column expressions.

Areas use the cylindrical equal-area (authalic) mapping of the ellipsoid
(Snyder, *Map Projections: A Working Manual*, 1987). With
``q(phi) = (1 - e^2) (sin phi / (1 - e^2 sin^2 phi) + atanh(e sin phi) / e)``
a region's area is ``a^2 / 2 * |integral of q d(lambda)|`` around its
boundary. Edges are straight in longitude/latitude, so along an edge phi is
linear in lambda and the integral is taken with 5-point Gauss-Legendre
quadrature (exact for edges along parallels and meridians, and consistent
when an edge is cut into pieces).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

A = 6378137.0                      # WGS84 semi-major axis, metres
FLAT = 1 / 298.257223563           # WGS84 flattening
E2 = FLAT * (2 - FLAT)             # first eccentricity squared
E = math.sqrt(E2)

# Gauss-Legendre nodes and weights on [0, 1], 5 points.
_GL_X, _GL_W = np.polynomial.legendre.leggauss(5)
GL_T = [float((x + 1) / 2) for x in _GL_X]
GL_W = [float(w / 2) for w in _GL_W]


def q_of(phi_rad: Column) -> Column:
    s = F.sin(phi_rad)
    return F.lit(1 - E2) * (s / (F.lit(1.0) - F.lit(E2) * s * s) + F.atanh(F.lit(E) * s) / F.lit(E))


def edge_q_integral(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Integral of q d(lambda) along a straight lon/lat edge (degrees in, radians out)."""
    dlam = F.radians(x2 - x1)
    mean_q = None
    for t, w in zip(GL_T, GL_W):
        term = F.lit(w) * q_of(F.radians(y1 + (y2 - y1) * F.lit(t)))
        mean_q = term if mean_q is None else mean_q + term
    return dlam * mean_q


def ring_area_km2(q_integral_sum: Column) -> Column:
    """Area of a ring from the summed edge integrals, in km^2."""
    return F.abs(q_integral_sum) * F.lit(A * A / 2.0 / 1e6)


# numpy versions for kernels that run inside tasks

def q_np(phi_rad):
    s = np.sin(phi_rad)
    return (1 - E2) * (s / (1 - E2 * s * s) + np.arctanh(E * s) / E)


def segment_q_integral_np(x1, y1, x2, y2):
    """Vectorised integral of q d(lambda) along straight edges (degrees in)."""
    x1, y1, x2, y2 = (np.asarray(v, dtype=float) for v in (x1, y1, x2, y2))
    acc = np.zeros(np.broadcast(x1, y1).shape)
    for t, w in zip(GL_T, GL_W):
        acc = acc + w * q_np(np.radians(y1 + (y2 - y1) * t))
    return np.radians(x2 - x1) * acc


KM2_PER_Q = A * A / 2.0 / 1e6


# cylindrical equal-area projection with a standard parallel

def cea_xy(lon: Column, lat: Column, std_parallel_deg: float = 45.0) -> tuple[Column, Column]:
    """Cylindrical equal-area x, y in metres on WGS84 with the given standard parallel."""
    p0 = math.radians(std_parallel_deg)
    k0 = math.cos(p0) / math.sqrt(1 - E2 * math.sin(p0) ** 2)
    x = F.lit(A * k0) * F.radians(lon)
    y = F.lit(A / (2 * k0)) * q_of(F.radians(lat))
    return x, y
