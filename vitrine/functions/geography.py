"""Geography: Brazilian state to region mapping and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five official regions of Brazil and the two-letter codes of their states.
BRAZIL_REGIONS = {
    "North": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Northeast": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Center-West": ("DF", "GO", "MS", "MT"),
    "Southeast": ("ES", "MG", "RJ", "SP"),
    "South": ("PR", "RS", "SC"),
}

UNKNOWN_REGION = "Unknown"
EARTH_RADIUS_KM = 6371.0


def state_to_region(state: Column, regions: dict[str, tuple[str, ...]] = BRAZIL_REGIONS,
                    default: str = UNKNOWN_REGION) -> Column:
    """Upper-cases the state and maps it to its region; anything else, NULL included, is ``default``."""
    s = F.upper(state)
    expr = None
    for region, states in regions.items():
        cond = s.isin(list(states))
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr.otherwise(F.lit(default))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def region_case_sql(state: str, regions: dict[str, tuple[str, ...]] = BRAZIL_REGIONS,
                    default: str = UNKNOWN_REGION) -> str:
    """The state-to-region mapping as a SQL CASE expression over column ``state``."""
    whens = " ".join(
        f"WHEN upper({state}) IN ({', '.join(repr(s) for s in states)}) THEN '{region}'"
        for region, states in regions.items())
    return f"CASE {whens} ELSE '{default}' END"
