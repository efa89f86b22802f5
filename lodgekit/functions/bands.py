"""Price bands (orders of magnitude) and budget / mid / luxury tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_band(price: Column | str) -> Column:
    """0 below 1, else floor(log10(price)) + 1, so band b >= 1 holds [10^(b-1), 10^b).

    The floor is corrected by one step where floating-point log10 lands just
    off an exact power of ten, so the band always matches its bounds.
    """
    p = F.col(price) if isinstance(price, str) else price
    raw = F.floor(F.log10(p)).cast("int") + 1
    fixed = (
        F.when(p < F.pow(F.lit(10.0), raw - 1), raw - 1)
        .when(p >= F.pow(F.lit(10.0), raw), raw + 1)
        .otherwise(raw)
    )
    return F.when(p.isNull(), F.lit(None).cast("int")).when(p < 1, F.lit(0)).otherwise(fixed).cast("int")


def band_lower(band: Column | str) -> Column:
    """Lower bound of a band: 0 for band 0, else 10^(band-1)."""
    b = F.col(band) if isinstance(band, str) else band
    return F.when(b == 0, F.lit(0)).otherwise(F.pow(F.lit(10), b - 1)).cast("bigint")


def band_upper(band: Column | str) -> Column:
    """Upper bound (exclusive) of a band: 10^band."""
    b = F.col(band) if isinstance(band, str) else band
    return F.pow(F.lit(10), b).cast("bigint")


def band_label(band: Column | str) -> Column:
    """`0-1`, `1-10`, `10-100`, ... for bands 0, 1, 2, ..."""
    return F.concat_ws("-", band_lower(band).cast("string"), band_upper(band).cast("string"))


def listing_tier(price: Column | str, low: Column | str, high: Column | str) -> Column:
    """First match wins: budget if price <= low, luxury if price >= high, else mid.

    A NULL price or missing thresholds fall through to `mid`.
    """
    p = F.col(price) if isinstance(price, str) else price
    lo = F.col(low) if isinstance(low, str) else low
    hi = F.col(high) if isinstance(high, str) else high
    return (
        F.when(p <= lo, F.lit("budget"))
        .when(p >= hi, F.lit("luxury"))
        .otherwise(F.lit("mid"))
    )
