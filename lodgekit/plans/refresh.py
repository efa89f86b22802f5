"""Keep the curated tables and the five reports up to date at one location as files land.

Each report remembers which runs of the curated tables it was made from. It is
made again only if one of them has moved on; else the stored rows are returned.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.plans.curate import CALENDAR_COLUMNS, CURATED_COLUMNS, refresh_calendar, refresh_listings
from lodgekit.plans.reports import CHART_COLUMNS, CHART_SCHEMA, REPORTS
from lodgekit.sources.stored import PART, StoredTable


def refresh_reports(spark: SparkSession, listing_files: str, calendar_files: str, location: str) -> DataFrame:
    """(report, chart columns, rebuilt) of all five reports, after folding in what is new under both input folders.

    `location` holds the curated tables and the reports. Only new files are read; a
    file that was replaced or removed makes its table start anew from all files.
    If nothing changed, no raw row is read. `rebuilt` tells whether this run made
    the report again. Runs at one location must follow one another.
    """
    listings, _ = refresh_listings(spark, listing_files, os.path.join(location, "curated", "listings"))
    calendar, _ = refresh_calendar(spark, calendar_files, os.path.join(location, "curated", "calendar"))
    runs = {"listings": listings.log()[-1]["number"], "calendar": calendar.log()[-1]["number"]}
    inputs = {"listings": listings.read().select(*CURATED_COLUMNS), "calendar": calendar.read().select(*CALENDAR_COLUMNS)}
    found = []
    for name, (build, reads) in REPORTS.items():
        stored = StoredTable(spark, os.path.join(location, "reports", name), CHART_SCHEMA)
        log, made_from = stored.log(), {(table, runs[table], None) for table in reads}
        old = {tuple(f) for f in log[-1]["files"]} if log else None
        if old != made_from:
            report = build(*[inputs[table] for table in reads]).select(*CHART_COLUMNS, F.lit(0).alias(PART))
            stored.commit(report, [0], log[-1]["number"] + 1 if log else 0, True, made_from)
        found.append(stored.read().select(F.lit(name).alias("report"), *CHART_COLUMNS, F.lit(old != made_from).alias("rebuilt")))
    return reduce(DataFrame.union, found)
