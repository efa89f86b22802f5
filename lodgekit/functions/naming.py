"""City, date and kind from snapshot file names.

Snapshot files are named `YYYY-MM-DD_<city>_<kind>.csv.gz`; review files omit
the date (`<city>_reviews.csv.gz`). The city exists only in the name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def file_name_pattern(kind: str, date_required: bool = True) -> str:
    """Regex for `DATE_CITY_KIND.csv.gz`; group 1 is the date, group 2 the city."""
    date = f"({_DATE})_" if date_required else f"(?:({_DATE})_)?"
    return f"^{date}([^_/]+)_{kind}[.]csv[.]gz$"


def city_from_file_name_sql(col: str, kind: str, date_required: bool = True) -> str:
    """The same as `city_from_file_name`, as a Spark SQL expression over column `col`."""
    pattern = file_name_pattern(kind, date_required)
    return f"nullif(regexp_extract(`{col}`, '{pattern}', 2), '')"


def city_from_file_name(c: Column | str, kind: str, date_required: bool = True) -> Column:
    """City token of a snapshot file name; NULL when the name does not fit.

    One regex evaluation per row: a name that does not fit extracts the
    empty string, and a fitting name never has an empty city.
    """
    c = F.col(c) if isinstance(c, str) else c
    pattern = file_name_pattern(kind, date_required)
    return F.nullif(F.regexp_extract(c, pattern, 2), F.lit(""))


def date_from_file_name(c: Column | str, kind: str) -> Column:
    """Snapshot date of a `DATE_CITY_KIND.csv.gz` name as DATE; NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    pattern = file_name_pattern(kind)
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit("")).try_cast("date")


def listing_city(c: Column | str = "file_name") -> Column:
    """City of a `DATE_CITY_listings.csv.gz` file name."""
    return city_from_file_name(c, "listings")


def calendar_city(c: Column | str = "file_name") -> Column:
    """City of a `DATE_CITY_calendar.csv.gz` file name."""
    return city_from_file_name(c, "calendar")


def review_city(c: Column | str = "file_name") -> Column:
    """City of a `[DATE_]CITY_reviews.csv.gz` file name."""
    return city_from_file_name(c, "reviews", date_required=False)


def base_name(c: Column | str) -> Column:
    """Last path segment of a file path or URI."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, r"([^/]*)$", 1)
