"""Compute an intermediate once and let every branch of a plan read it.

Used where a plan reads one intermediate from several branches (a report's
means and medians both read the curated listings) and by iterative jobs. The
intermediate is written as Parquet to a folder of its own in the cluster's
shared folder. Its lineage ends there, so a lost executor costs nothing but
the running tasks, a later call over changed input never meets an old copy,
and Spark knows the table's size when it chooses join strategies.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from lodgekit.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a new folder in the shared folder and return the table read back."""
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "lodgekit", "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
