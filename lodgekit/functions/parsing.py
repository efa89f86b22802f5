"""Column parsers for the text fields of raw snapshot tables.

All parsers are built from Spark's own expressions so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgekit.functions.constants import RESPONSE_HOURS, USD_PER_LOCAL

# A strictly formatted price: `$`, 1-3 digits, up to two `,ddd` groups and an
# optional one- or two-digit fraction, e.g. `$1,234.50`. Nothing may follow,
# not even a line break.
STRICT_PRICE_PATTERN = "^[$][0-9]{1,3}(,[0-9]{3}){0,2}([.][0-9]{1,2})?(?![^0]|0)"


# The only forms of a number and of a date. A cast alone would also read `100d`,
# `0x1p3` or `Infinity`.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}(?![^0]|0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: Column | str) -> Column:
    """Strict price reading: `$1,234.50` -> 1234.5; anything off-format -> NULL."""
    c = _col(c)
    return F.when(c.rlike(STRICT_PRICE_PATTERN), F.replace(F.replace(c, F.lit("$")), F.lit(",")).cast("double"))


def parse_price_loose(c: Column | str) -> Column:
    """Loose price reading: drop `$`, `,` and `|`, trim, read as a number, else NULL."""
    return to_double(F.trim(F.regexp_replace(_col(c), r"[$,|]", "")))


def price_form(c: Column | str) -> Column:
    """Classify a price text as `missing`, `strict`, `loose` or `unparseable`."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(c.rlike(STRICT_PRICE_PATTERN), F.lit("strict"))
        .when(parse_price_loose(c).isNotNull(), F.lit("loose"))
        .otherwise(F.lit("unparseable"))
    )


def parse_percent(c: Column | str) -> Column:
    """`95%` -> 95.0 on a 0-100 scale; `N/A` and other text -> NULL."""
    return to_double(F.replace(_col(c), F.lit("%"), F.lit("")))


def to_double(c: Column | str) -> Column:
    """Lenient numeric reading: non-numeric text becomes NULL."""
    c = _col(c)
    return F.when(c.cast("string").rlike(NUMBER_PATTERN), c.try_cast("double"))


def to_long(c: Column | str) -> Column:
    """Lenient integer reading: text that is not an integer becomes NULL."""
    return _col(c).try_cast("bigint")


def to_int(c: Column | str) -> Column:
    """Lenient 32-bit integer reading: text that is not an integer becomes NULL."""
    return _col(c).try_cast("int")


def to_date(c: Column | str) -> Column:
    """`YYYY-MM-DD` text (or a date) as DATE; anything else NULL."""
    c = _col(c)
    return F.when(c.cast("string").rlike(DATE_PATTERN), c.try_cast("date"))


# The parsers above as Spark SQL text over a named column. A wide projection
# built from these strings is one call to Spark instead of several per column.


def parse_price_sql(col: str) -> str:
    """`parse_price` as Spark SQL text over column `col`."""
    return f"CASE WHEN `{col}` RLIKE '{STRICT_PRICE_PATTERN}' THEN CAST(regexp_replace(`{col}`, '[$,]', '') AS DOUBLE) END"


def parse_percent_sql(col: str) -> str:
    """`parse_percent` as Spark SQL text over column `col`."""
    number = f"replace(`{col}`, '%', '')"
    return f"CASE WHEN {number} RLIKE {_sql_literal(NUMBER_PATTERN)} THEN try_cast({number} AS DOUBLE) END"


def lenient_sql(col: str, sql_type: str) -> str:
    """A lenient cast of column `col` as Spark SQL text."""
    cast = f"try_cast(`{col}` AS {sql_type})"
    if sql_type.upper() == "DOUBLE":
        return f"CASE WHEN CAST(`{col}` AS STRING) RLIKE {_sql_literal(NUMBER_PATTERN)} THEN {cast} END"
    if sql_type.upper() == "DATE":
        return f"CASE WHEN CAST(`{col}` AS STRING) RLIKE '{DATE_PATTERN}' THEN {cast} END"
    return cast


def usd_rate_sql(city_sql: str, rates: dict[str, float] | None = None, default_rate: float | None = None) -> str:
    """`usd_rate` as Spark SQL text over a city expression."""
    table = USD_PER_LOCAL if rates is None else rates
    pairs = ", ".join(f"{_sql_literal(c)}, {_sql_literal(float(r))}" for c, r in table.items())
    lookup = f"try_element_at(map({pairs}), {city_sql})"
    return lookup if default_rate is None else f"coalesce({lookup}, {_sql_literal(float(default_rate))})"


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return f"{float(v)!r}D"


def _literal_map(mapping: dict) -> Column:
    """A literal map column, built as one SQL expression."""
    return F.expr("map(" + ", ".join(f"{_sql_literal(k)}, {_sql_literal(v)}" for k, v in mapping.items()) + ")")


def usd_rate(city: Column | str, rates: dict[str, float] | None = None, default_rate: float | None = None) -> Column:
    """USD per local unit for a city; NULL (or `default_rate`) for a city without a known rate."""
    rate = F.try_element_at(_literal_map(USD_PER_LOCAL if rates is None else rates), _col(city))
    return rate if default_rate is None else F.coalesce(rate, F.lit(float(default_rate)))


def to_usd(
    price: Column | str, city: Column | str, rates: dict[str, float] | None = None, default_rate: float | None = None
) -> Column:
    """Local price times the city's USD rate, unrounded; NULL for an unknown city unless `default_rate`."""
    return _col(price) * usd_rate(city, rates, default_rate)


def response_hours(c: Column | str, scale: dict[str, int] | None = None) -> Column:
    """Response-time label -> hours (exact, case-sensitive); unknown text -> NULL."""
    return F.try_element_at(_literal_map(RESPONSE_HOURS if scale is None else scale), _col(c))
