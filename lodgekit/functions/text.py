"""Text helpers: amenity lists, white-space normalisation, script detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A JSON array of strings and nothing else.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
STRING_ARRAY = rf"^\s*+\[\s*+(?:{_STRING}\s*+(?:,\s*+{_STRING}\s*+)*+)?\]\s*+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amenity_count(c: Column | str) -> Column:
    """Comma-separated pieces of the amenity text; `[]` counts 1, NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.size(F.split(c, ",")))


def amenity_count_json(c: Column | str) -> Column:
    """Elements of the amenity text read as a JSON array (`[]` is 0)."""
    return F.json_array_length(_col(c))


def amenity_names(c: Column | str) -> Column:
    """The amenity text as an array of distinct names; NULL unless it is a JSON string array."""
    c = _col(c)
    return F.when(c.rlike(STRING_ARRAY), F.array_distinct(F.from_json(c, "array<string>")))


def squash_whitespace(c: Column | str) -> Column:
    """Outer white space removed, inner runs of white space replaced by one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), r"\s+", " ")


def has_cjk_or_thai(c: Column | str) -> Column:
    """True when the text holds a CJK ideograph (U+4E00-U+9FFF) or Thai letter (U+0E00-U+0E7F)."""
    return _col(c).rlike(r"[\u4E00-\u9FFF\u0E00-\u0E7F]")
