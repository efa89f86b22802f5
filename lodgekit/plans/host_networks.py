"""Operators behind several host accounts, found by shared registration numbers and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions.text import squash_whitespace
from lodgekit.operators.graph import bipartite_components
from lodgekit.operators.materialize import materialize
from lodgekit.plans.listings import license_status, newest_rows, newest_rows_sql
from lodgekit.sources import tables


def operator_networks(raw: DataFrame) -> DataFrame:
    """(host_id, operator_id, hosts, listings): every host with the operator it belongs to.

    Hosts are linked when listings of theirs show the same registration number
    or the same description. `hosts` and `listings` count the whole operator's.
    Each number or text is a node of the graph, so hosts are never compared in pairs.
    """
    rows = materialize(
        newest_rows(raw, ["host_id", "license", "description"], keep_null_city=True).select(
            "host_id",
            F.when(license_status("license") == "registered", F.lower(F.regexp_replace("license", r"^\s+|\s+$", ""))).alias("license"),
            squash_whitespace("description").alias("description"),
        )
    )
    shown = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.nullif(F.col(c), F.lit("")).alias("value")) for c in ("license", "description")]))
    links = rows.select("host_id", shown.alias("shown")).where("shown.value IS NOT NULL").select("host_id", F.concat_ws(":", "shown.kind", "shown.value").alias("shown"))
    operators = bipartite_components(links, "host_id", "shown").select("host_id", "component_id")
    hosts = rows.groupBy("host_id").agg(F.count("*").alias("own")).join(operators, "host_id", "left").select("host_id", "own", F.coalesce("component_id", "host_id").alias("operator_id"))
    hosts = materialize(hosts)
    sizes = hosts.groupBy("operator_id").agg(F.count("*").alias("hosts"), F.sum("own").alias("listings"))
    return hosts.join(sizes, "operator_id").select("host_id", "operator_id", "hosts", "listings")


def run_operator_networks(spark: SparkSession, base_dir: str) -> DataFrame:
    return operator_networks(tables.listing_snapshots(spark, base_dir))


OPERATOR_NETWORKS_SQL = f"""
WITH RECURSIVE n AS (
  SELECT id, host_id, lower(regexp_replace(license, '^\\s+|\\s+$', '', 'g')) AS l,
         regexp_replace(regexp_replace(description, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS d
  FROM ({newest_rows_sql(["host_id", "license", "description"], keep_null_city=True)}) x),
k AS (SELECT DISTINCT host_id, 'l' || l AS k FROM n WHERE l NOT IN ('', 'exempt', 'pending')
      UNION SELECT DISTINCT host_id, 'd' || d FROM n WHERE d <> ''),
e AS (SELECT DISTINCT a.host_id AS a, b.host_id AS b FROM k a JOIN k b ON a.k = b.k),
r AS (SELECT DISTINCT host_id AS a, host_id AS b FROM n UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
o AS (SELECT a AS host_id, min(b) AS operator_id FROM r GROUP BY a),
s AS (SELECT operator_id, count(DISTINCT host_id) AS hosts, count(*) AS listings FROM n JOIN o USING (host_id) GROUP BY operator_id)
SELECT host_id, operator_id, hosts, listings FROM o JOIN s USING (operator_id)
"""
