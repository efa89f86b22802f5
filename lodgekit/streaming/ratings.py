"""Alerts on listings whose overall rating dropped by 0.2 or more between snapshots.

Snapshot files stream in, possibly late and out of date order. Per listing
the state store keeps the chosen row of every snapshot day (greatest file
name, then greatest rating) and the alerts currently standing. When a
batch touches a listing, its alerts are recomputed over the whole history
and only the differences are appended to the alert table as events: a new
or changed alert (`active` true) or a withdrawn one (`active` false, when a
late file slips a snapshot between two others). The standing alerts are
the latest event per (id, last_scraped) that is active, which is the same
whatever the arrival order.

The per-listing state is small (one entry per snapshot day), so the Python
function only merges a few rows per listing; grouping, state and exactly-once
appends are Structured Streaming's (`applyInPandasWithState`, file sink).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from lodgekit.streaming import ANY_AGE
from lodgekit.functions import parsing as P
from lodgekit.session import ship_package

DROP_THRESHOLD = 0.2
TOLERANCE = 1e-9

STATE_SCHEMA = (
    "days array<int>, files array<string>, ratings array<double>, "
    "alert_days array<int>, alert_prev_days array<int>, alert_prev array<double>, alert_now array<double>, seq bigint"
)
EVENT_SCHEMA = (
    "id bigint, day int, prev_day int, prev_rating double, rating double, drop double, active boolean, seq bigint"
)


def _better(a: tuple[str, float | None], b: tuple[str, float | None]) -> bool:
    """True when row a beats row b: greater file name, then greater rating (missing lowest)."""
    if a[0] != b[0]:
        return a[0] > b[0]
    ra = float("-inf") if a[1] is None else a[1]
    rb = float("-inf") if b[1] is None else b[1]
    return ra > rb


def alerts_of(history: dict[int, tuple[str, float | None]]) -> dict[int, tuple[int, float, float]]:
    """day -> (prev_day, prev_rating, rating) for every drop of at least the threshold."""
    rated = sorted((d, r) for d, (_, r) in history.items() if r is not None)
    out = {}
    for (d0, r0), (d1, r1) in zip(rated, rated[1:]):
        if r0 - r1 >= DROP_THRESHOLD - TOLERANCE:
            out[d1] = (d0, r0, r1)
    return out


def track_listing(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one listing's new rows into its history and emit the alert changes as events."""
    (listing_id,) = key
    if state.exists:
        days, files, ratings, a_days, a_prev_days, a_prev, a_now, seq = state.get
        history = {int(d): (f, None if r is None or pd.isna(r) else float(r)) for d, f, r in zip(days, files, ratings)}
        standing = {int(d): (int(p), float(pr), float(n)) for d, p, pr, n in zip(a_days, a_prev_days, a_prev, a_now)}
    else:
        history, standing, seq = {}, {}, 0
    for pdf in batches:
        for d, f, r in zip(pdf["day"], pdf["file_name"], pdf["rating"]):
            row = (f, None if r is None or pd.isna(r) else float(r))
            d = int(d)
            if d not in history or _better(row, history[d]):
                history[d] = row
    fresh = alerts_of(history)
    events = []
    for d, (p, pr, n) in sorted(fresh.items()):
        if standing.get(d) != (p, pr, n):
            seq += 1
            events.append((listing_id, d, p, pr, n, pr - n, True, seq))
    for d in sorted(set(standing) - set(fresh)):
        p, pr, n = standing[d]
        seq += 1
        events.append((listing_id, d, p, pr, n, pr - n, False, seq))
    days = sorted(history)
    state.update(
        (
            days,
            [history[d][0] for d in days],
            [history[d][1] for d in days],
            sorted(fresh),
            [fresh[d][0] for d in sorted(fresh)],
            [fresh[d][1] for d in sorted(fresh)],
            [fresh[d][2] for d in sorted(fresh)],
            seq,
        )
    )
    cols = ["id", "day", "prev_day", "prev_rating", "rating", "drop", "active", "seq"]
    yield pd.DataFrame(events, columns=cols)


DECIMAL_PATTERN = r"^\s*[+-]?[0-9]+([.][0-9]+)?\s*$"


def rating_rows(raw: DataFrame) -> DataFrame:
    """(id, day, file_name, rating) per snapshot row; a rating that is not a plain decimal number is NULL."""
    rating = F.when(F.col("review_scores_rating").rlike(DECIMAL_PATTERN), P.to_double("review_scores_rating"))
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        F.unix_date(P.to_date("last_scraped")).alias("day"),
        "file_name",
        rating.alias("rating"),
    ).where(F.col("day").isNotNull())


def start_alert_stream(
    spark: SparkSession,
    landing: str,
    raw_schema: StructType | str,
    events_table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending alert events as listing files land; returns the running query."""
    ship_package(spark)
    rows = rating_rows(spark.readStream.schema(raw_schema).option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", ANY_AGE).parquet(landing))
    events = rows.groupBy("id").applyInPandasWithState(
        track_listing, EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return (
        events.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", events_table)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def alert_stream(
    spark: SparkSession,
    landing: str,
    raw_schema: StructType | str,
    events_table: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process every listing file now in `landing`; returns the standing alerts."""
    start_alert_stream(spark, landing, raw_schema, events_table, checkpoint, files_per_batch).awaitTermination()
    return standing_alerts(spark.read.schema(EVENT_SCHEMA).parquet(events_table))


def standing_alerts(events: DataFrame) -> DataFrame:
    """The latest event per (id, day), where it is active, as alert rows."""
    w = Window.partitionBy("id", "day").orderBy(F.col("seq").desc())
    latest = events.withColumn("_r", F.row_number().over(w)).where((F.col("_r") == 1) & F.col("active"))
    return latest.select(
        "id",
        F.date_from_unix_date("day").alias("last_scraped"),
        F.date_from_unix_date("prev_day").alias("prev_last_scraped"),
        "prev_rating",
        "rating",
        "drop",
    )


def rating_drops(raw: DataFrame) -> DataFrame:
    """The same alerts computed in one batch pass (the reference for the stream)."""
    rows = rating_rows(raw)
    w_day = Window.partitionBy("id", "day").orderBy(F.col("file_name").desc(), F.col("rating").desc_nulls_last())
    kept = rows.withColumn("_r", F.row_number().over(w_day)).where((F.col("_r") == 1) & F.col("rating").isNotNull())
    w = Window.partitionBy("id").orderBy("day")
    paired = kept.select(
        "id", "day", "rating", F.lag("day").over(w).alias("prev_day"), F.lag("rating").over(w).alias("prev_rating")
    )
    alerts = paired.where(F.col("prev_rating") - F.col("rating") >= DROP_THRESHOLD - TOLERANCE)
    return alerts.select(
        "id",
        F.date_from_unix_date("day").alias("last_scraped"),
        F.date_from_unix_date("prev_day").alias("prev_last_scraped"),
        "prev_rating",
        "rating",
        (F.col("prev_rating") - F.col("rating")).alias("drop"),
    )


# Reference SQL (DuckDB): the standing alerts once every file is processed.
RATING_ALERTS_SQL = """
SELECT id, last_scraped, prev_last_scraped, prev_rating, rating, prev_rating - rating AS drop FROM (
  SELECT id, last_scraped, rating, lag(last_scraped) OVER w AS prev_last_scraped, lag(rating) OVER w AS prev_rating
  FROM (
    SELECT * FROM (
      SELECT CAST(id AS BIGINT) AS id, TRY_CAST(last_scraped AS DATE) AS last_scraped, file_name,
             CASE WHEN NOT isnan(TRY_CAST(review_scores_rating AS DOUBLE)) THEN TRY_CAST(review_scores_rating AS DOUBLE) END
               AS rating
      FROM listing_snapshots
    ) r WHERE last_scraped IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, last_scraped ORDER BY file_name DESC, rating DESC NULLS LAST) = 1
  ) k WHERE rating IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY last_scraped)
) a WHERE prev_rating - rating >= 0.2 - 1e-9
"""
