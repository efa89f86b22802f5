"""What becomes of open nights: occupancy over time, busy dates, gaps nobody can book, price cuts.

A night is one date of one listing. It is booked if any of its calendar rows
says so, else open if any row says that, else unknown. All jobs deal the
calendar rows out by listing once; every further step works on rows that are
already together. What a file's name and the city's other files tell is joined
as a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions import parsing as P
from lodgekit.plans.calendar_history import NIGHT, SNAPSHOT_ROWS_SQL, all_calendars, by_listing, snapshot_files, snapshot_rows
from lodgekit.plans.curate import CALENDAR_CITY_SQL
from lodgekit.plans.listings import INT_SQL
from lodgekit.session import output_path
from lodgekit.sources import tables
from lodgekit.sources.sinks import write_parquet


def night_state() -> Column:
    """`booked`, `open` or `unknown` of a group of calendar rows."""
    return F.when(F.bool_or(F.col("available") == "f"), "booked").when(F.bool_or(F.col("available") == "t"), "open").otherwise("unknown")


def packed_dates(rows: DataFrame) -> DataFrame:
    """`rows` that differ only in `date` as one row for 64 days, with a bit of `dates` for each date; equal rows become one.

    A file holds so many nights that a task reading it would keep gigabytes of
    single rows until they are dealt out.
    """
    others = [c for c in rows.columns if c != "date"]
    return rows.groupBy(*others, F.shiftright(F.unix_date("date"), 6).alias("block")).agg(F.bit_or(F.expr("shiftleft(1L, unix_date(date) & 63)")).alias("dates"))


def unpacked_dates(packed: DataFrame) -> DataFrame:
    """One row per date again; a missing date stays one row."""
    days = F.when(F.col("dates").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(63)))
    single = packed.withColumn("day", F.explode(days)).where("dates IS NULL OR (dates & shiftleft(1L, day)) <> 0")
    return single.withColumn("date", F.expr("date_from_unix_date(block * 64 + day)")).drop("block", "dates", "day")


def newest_nights(calendar: DataFrame) -> DataFrame:
    """(city, listing_id, date, state, minimum) of each city's newest snapshot, sorted out by listing.

    `minimum` is the shortest stay that any row of the night allows, 1 if none says.
    """
    newest = snapshot_files(calendar).where("age = 1")
    rows = snapshot_rows(calendar, newest).select(*NIGHT, "available", "minimum_nights")
    minimum = F.coalesce(F.min(P.to_long("minimum_nights")), F.lit(1).cast("long"))
    return unpacked_dates(by_listing(packed_dates(rows), newest)).groupBy(*NIGHT).agg(night_state().alias("state"), minimum.alias("minimum"))


def unbookable_gaps(calendar: DataFrame) -> DataFrame:
    """Runs of open nights between two bookings in which no stay is long enough for the minimum.

    A stay from a night fits if the gap still has that night's minimum of
    nights left. Runs next to an unknown or missing night are left out.
    """
    by_date = Window.partitionBy("city", "listing_id").orderBy("date")

    def neighbour(step: int) -> Column:
        return F.when(F.lag("date", step).over(by_date) == F.date_sub("date", step), F.lag("state", step).over(by_date))

    nights = newest_nights(calendar).withColumns({"before": neighbour(1), "after": neighbour(-1)})
    starts = (F.col("state") == "open") & ~F.col("before").eqNullSafe("open")
    runs = nights.withColumn("run", F.count_if(starts).over(by_date)).where("state = 'open'")
    gaps = runs.groupBy("city", "listing_id", "run").agg(
        F.min("date").alias("first_night"),
        F.max("date").alias("last_night"),
        F.count("*").alias("nights"),
        F.min("minimum").alias("least_minimum"),
        F.min(F.unix_date("date") + F.col("minimum") - 1).alias("earliest_end"),
        F.min_by("before", "date").alias("before"),
        F.max_by("after", "date").alias("after"),
    )
    stuck = gaps.where((F.col("before") == "booked") & (F.col("after") == "booked") & (F.col("earliest_end") > F.unix_date("last_night")))
    return stuck.select("city", "listing_id", "first_night", "last_night", "nights", "least_minimum")


def demand_peaks(calendar: DataFrame) -> DataFrame:
    """Booked share per city and date, next to the usual share of that weekday four weeks around it."""
    known = newest_nights(calendar).where("state <> 'unknown'")
    dates = known.groupBy("city", "date").agg(F.count("*").alias("nights"), (F.count_if(F.col("state") == "booked") / F.count("*")).alias("booked_share"))
    weekday = Window.partitionBy("city", F.dayofweek("date")).orderBy(F.unix_date("date"))
    around = F.concat(*[F.collect_list("booked_share").over(weekday.rangeBetween(*days)) for days in ((-28, -1), (1, 28))])
    middle = (F.get("around", F.floor((F.size("around") - 1) / 2).cast("int")) + F.get("around", F.floor(F.size("around") / 2).cast("int"))) / 2
    usual = dates.withColumn("around", F.array_sort(around)).withColumn("usual_share", F.when(F.size("around") > 0, middle))
    return usual.select("city", "date", "nights", "booked_share", "usual_share", (F.col("booked_share") - F.col("usual_share")).alias("uplift"))


def price_cut_effect(calendar: DataFrame) -> DataFrame:
    """Share of open nights booked by the next snapshot, after a lower, an equal and a higher price.

    Three snapshots in a row are compared: the night is open and priced in the
    first two, and booked or open in the third.
    """
    files = snapshot_files(calendar)
    rows = by_listing(snapshot_rows(calendar, files), files)
    nights = rows.groupBy(*NIGHT, "snapshot_date", "age").agg(night_state().alias("state"), F.max(P.parse_price("price")).alias("price"))
    by_night = Window.partitionBy(*NIGHT).orderBy("snapshot_date")
    past = {f"{c}_{k}": F.lag(c, k).over(by_night) for c in ("age", "state", "price") for k in (1, 2)}
    compared = nights.withColumns(past).where("state <> 'unknown' AND state_1 = 'open' AND state_2 = 'open' AND price_1 IS NOT NULL AND price_2 IS NOT NULL")
    compared = compared.where("age_1 = age + 1 AND age_2 = age + 2")
    move = F.when(F.col("price_1") < F.col("price_2"), "lower").when(F.col("price_1") > F.col("price_2"), "higher").otherwise("same")
    counted = compared.groupBy("city", "snapshot_date", F.trunc("date", "month").alias("stay_month"), move.alias("price_move")).agg(
        F.count("*").alias("nights"),
        F.count_if(F.col("state") == "booked").alias("booked_nights"),
        F.avg(F.when(F.col("price_2") != 0, F.col("price_1") / F.col("price_2"))).alias("mean_price_ratio"),
    )
    return counted.select("city", "snapshot_date", "stay_month", "price_move", "nights", "booked_nights", (F.col("booked_nights") / F.col("nights")).alias("booked_share"), "mean_price_ratio")


def settled_calendar(calendar: DataFrame) -> DataFrame:
    """(city, listing_id, date, snapshot_date, state, settled): every night as its last calendar saw it.

    For each date only the city's newest snapshot up to that date counts, so a
    new snapshot changes nothing before its own date. `settled` nights lie before the city's newest snapshot.
    """
    files = snapshot_files(calendar)
    counting = snapshot_rows(calendar, files).where("date >= snapshot_date AND (next_date IS NULL OR date < next_date)")
    settled = (F.col("date") < F.col("newest_date")).alias("settled")
    return by_listing(counting, files).groupBy(*NIGHT, "snapshot_date", settled).agg(night_state().alias("state"))


def occupancy_history(nights: DataFrame) -> DataFrame:
    """Occupancy per city and month of stay, from the stored history of nights."""
    known = nights.where("state <> 'unknown'")
    booked, settled = F.count_if(F.col("state") == "booked"), F.count_if("settled")
    listings = known.groupBy("city", F.trunc("date", "month").alias("stay_month"), "listing_id").agg(F.count("*").alias("n"), booked.alias("b"), settled.alias("s"))
    months = listings.groupBy("city", "stay_month").agg(F.count("*").alias("listings"), F.sum("n").alias("nights"), F.sum("b").alias("booked_nights"), F.sum("s").alias("settled_nights"))
    return months.select("city", "stay_month", "listings", "nights", "booked_nights", (F.col("booked_nights") / F.col("nights")).alias("occupancy_share"), "settled_nights")


def run_unbookable_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return unbookable_gaps(tables.calendar_days(spark, base_dir))


def run_demand_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand_peaks(tables.calendar_days(spark, base_dir))


def run_price_cut_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_cut_effect(all_calendars(spark, base_dir))


def run_occupancy_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the joined history of nights, then sum it up."""
    path = output_path(spark, "calendar/settled_nights")
    write_parquet(settled_calendar(all_calendars(spark, base_dir)), path)
    return occupancy_history(spark.read.parquet(path))


# Reference SQL (DuckDB) --------------------------------------------------------------------

STATE_SQL = "CASE WHEN bool_or(available = 'f') THEN 'booked' WHEN bool_or(available = 't') THEN 'open' ELSE 'unknown' END"

NEWEST_NIGHTS_SQL = f"""
SELECT city, listing_id, date, {STATE_SQL} AS state, coalesce(min({INT_SQL.format(c="minimum_nights")}), 1) AS minimum FROM (
  SELECT *, max(snapshot_date) OVER (PARTITION BY city) AS newest FROM (
    SELECT *, {CALENDAR_CITY_SQL} AS city, TRY_CAST(substr(file_name, 1, 10) AS DATE) AS snapshot_date FROM calendar_days) a
  WHERE city IS NOT NULL AND snapshot_date IS NOT NULL) b
WHERE snapshot_date = newest GROUP BY ALL
"""

UNBOOKABLE_GAPS_SQL = f"""
WITH n AS ({NEWEST_NIGHTS_SQL}),
o AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city, listing_id ORDER BY date) AS INTEGER) AS island FROM n WHERE state = 'open'),
g AS (SELECT city, listing_id, island, min(date) AS first_night, max(date) AS last_night, count(*) AS nights, min(minimum) AS least_minimum
      FROM o GROUP BY ALL)
SELECT city, listing_id, first_night, last_night, nights, CAST(least_minimum AS BIGINT) AS least_minimum FROM g
WHERE EXISTS (FROM n WHERE n.city = g.city AND n.listing_id = g.listing_id AND n.date = g.first_night - 1 AND state = 'booked')
  AND EXISTS (FROM n WHERE n.city = g.city AND n.listing_id = g.listing_id AND n.date = g.last_night + 1 AND state = 'booked')
  AND NOT EXISTS (FROM o WHERE o.city = g.city AND o.listing_id = g.listing_id AND o.island = g.island AND o.minimum <= g.last_night - o.date + 1)
"""

DEMAND_PEAKS_SQL = f"""
WITH d AS (SELECT city, date, count(*) AS nights, count(*) FILTER (WHERE state = 'booked') / count(*) AS booked_share
           FROM ({NEWEST_NIGHTS_SQL}) n WHERE state <> 'unknown' GROUP BY ALL),
u AS (SELECT a.city, a.date, median(b.booked_share) AS usual_share
      FROM d a JOIN d b ON a.city = b.city AND abs(a.date - b.date) IN (7, 14, 21, 28) GROUP BY ALL)
SELECT d.city, d.date, nights, booked_share, usual_share, booked_share - usual_share AS uplift
FROM d LEFT JOIN u ON d.city = u.city AND d.date = u.date
"""

PRICE_CUT_EFFECT_SQL = f"""
WITH r AS ({SNAPSHOT_ROWS_SQL}),
n AS (SELECT city, listing_id, date, snapshot_date, {STATE_SQL} AS state, max(price) AS price FROM r GROUP BY ALL),
s AS (SELECT city, snapshot_date, lag(snapshot_date) OVER w AS second, lag(snapshot_date, 2) OVER w AS first
      FROM (SELECT DISTINCT city, snapshot_date FROM r) x WINDOW w AS (PARTITION BY city ORDER BY snapshot_date)),
c AS (SELECT s.city, s.snapshot_date, CAST(date_trunc('month', c.date) AS DATE) AS stay_month, c.state, a.price AS p1, b.price AS p2
      FROM s JOIN n c ON c.city = s.city AND c.snapshot_date = s.snapshot_date AND c.state <> 'unknown'
      JOIN n b ON b.city = s.city AND b.snapshot_date = s.second AND b.listing_id = c.listing_id AND b.date = c.date AND b.state = 'open'
      JOIN n a ON a.city = s.city AND a.snapshot_date = s.first AND a.listing_id = c.listing_id AND a.date = c.date AND a.state = 'open'
      WHERE a.price IS NOT NULL AND b.price IS NOT NULL)
SELECT city, snapshot_date, stay_month, CASE WHEN p2 < p1 THEN 'lower' WHEN p2 > p1 THEN 'higher' ELSE 'same' END AS price_move,
       count(*) AS nights, count(*) FILTER (WHERE state = 'booked') AS booked_nights,
       count(*) FILTER (WHERE state = 'booked') / count(*) AS booked_share, avg(p2 / p1) FILTER (WHERE p1 <> 0) AS mean_price_ratio
FROM c GROUP BY ALL
"""

OCCUPANCY_HISTORY_SQL = f"""
WITH r AS ({SNAPSHOT_ROWS_SQL}),
s AS (SELECT DISTINCT city, snapshot_date FROM r),
d AS (SELECT x.city, x.date, max(s.snapshot_date) AS snapshot_date
      FROM (SELECT DISTINCT city, date FROM r) x JOIN s ON s.city = x.city AND s.snapshot_date <= x.date GROUP BY ALL),
n AS (SELECT r.city, listing_id, r.date, {STATE_SQL} AS state
      FROM r JOIN d ON r.city = d.city AND r.date = d.date AND r.snapshot_date = d.snapshot_date GROUP BY ALL)
SELECT n.city, CAST(date_trunc('month', date) AS DATE) AS stay_month, count(DISTINCT listing_id) AS listings, count(*) AS nights,
       count(*) FILTER (WHERE state = 'booked') AS booked_nights, count(*) FILTER (WHERE state = 'booked') / count(*) AS occupancy_share,
       count(*) FILTER (WHERE date < newest) AS settled_nights
FROM n JOIN (SELECT city, max(snapshot_date) AS newest FROM s GROUP BY city) m ON n.city = m.city WHERE state <> 'unknown' GROUP BY ALL
"""
