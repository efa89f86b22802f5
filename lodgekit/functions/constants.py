"""Domain constants: currency rates, response-time scale, quantiles.

Every value here is a default; the functions that use them take an override.
"""

from __future__ import annotations

# US dollars per unit of each city's local currency (prices are scraped in
# the local currency but always written with a `$` sign).
USD_PER_LOCAL = {
    "new-york-city": 1.0,
    "los-angeles": 1.0,
    "san-francisco": 1.0,
    "chicago": 1.0,
    "austin": 1.0,
    "paris": 1.166,
    "barcelona": 1.166,
    "amsterdam": 1.166,
    "berlin": 1.166,
    "london": 1.347,
    "tokyo": 0.0063,
    "sydney": 0.671,
    "bangkok": 0.032,
    "toronto": 0.721,
    "mexico-city": 0.056,
}

# Host response-time labels and the hours each stands for.
RESPONSE_HOURS = {
    "within an hour": 1,
    "within a few hours": 6,
    "within a day": 24,
    "a few days or more": 48,
    "N/A": 72,
}

# Nights in a year, used for potential revenue.
NIGHTS_PER_YEAR = 365

# Quantiles that split listings into budget / mid / luxury tiers.
TIER_QUANTILES = (0.25, 0.75)

# Quantiles reported for price per guest.
GUEST_PRICE_QUANTILES = (0.25, 0.90)

# Relative accuracy parameter of Spark's quantile sketch (rank error 1/accuracy).
SKETCH_ACCURACY = 10000
