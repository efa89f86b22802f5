"""Tables that are brought up to date part by part, with a record of the files they were made from.

A stored table is cut into numbered parts. A run writes new copies of just the
parts it changes, into a folder of its own, and then logs in one row which parts
those are and which input files it read. Readers take the newest logged copy of
every part. Nothing is overwritten, so earlier results stay readable. A run
that failed before its log row was written has changed nothing, and the next run
takes its number and its folder.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "number bigint, anew boolean, parts array<int>, path string, files array<struct<path:string,length:bigint,modified:bigint>>"
PART = "_part"


def input_files(spark: SparkSession, path: str) -> set[tuple]:
    """(path, length, modification time) of every file under `path`; contents are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return {tuple(r) for r in found.select("path", "length", F.unix_micros("modificationTime")).collect()}


@dataclass(frozen=True)
class StoredTable:
    spark: SparkSession
    location: str
    schema: StructType | str

    def log(self, before: int | None = None) -> list:
        """Log rows that still count, oldest first: those since the table was last made anew."""
        try:
            rows = sorted(self.spark.read.schema(LOG).option("recursiveFileLookup", "true").parquet(os.path.join(self.location, "log")).collect(), key=lambda r: r["number"])
        except AnalysisException:  # no run has finished yet
            return []
        rows = [r for r in rows if before is None or r["number"] < before]
        return rows[max((i for i, r in enumerate(rows) if r["anew"]), default=0) :]

    def read(self, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The newest copy of all parts or of some, as runs before number `before` left them."""
        newest = {part: r["path"] for r in self.log(before) for part in r["parts"] if parts is None or part in set(parts)}
        copies: dict[str, list[int]] = {}
        for part, path in newest.items():
            copies.setdefault(path, []).append(part)
        wide = StructType.fromDDL(self.schema) if isinstance(self.schema, str) else self.schema
        tables = [self.spark.read.schema(StructType([*wide, *StructType.fromDDL(f"{PART} int")])).parquet(p).where(F.col(PART).isin(n)) for p, n in copies.items()]
        return reduce(DataFrame.union, tables).drop(PART) if tables else self.spark.createDataFrame([], wide)

    def commit(self, rows: DataFrame, parts: Iterable[int], number: int, anew: bool = False, files: Iterable[tuple] = ()) -> None:
        """Write `rows`, which hold their part in `_part`, as the new copies of `parts`; `anew` ends all earlier ones."""
        path = os.path.join(self.location, f"run-{number:010d}")
        rows.write.mode("overwrite").partitionBy(PART).parquet(path)
        names = ("path", "length", "modified")
        row = {"number": number, "anew": anew, "parts": sorted(parts), "path": path, "files": [dict(zip(names, f)) for f in sorted(files)]}
        # Parsed inside Spark, so that no Python worker has to start for one row.
        entry = self.spark.range(0, 1, 1, 1).select(F.from_json(F.lit(json.dumps(row)), LOG).alias("row")).select("row.*")
        entry.write.mode("overwrite").parquet(os.path.join(self.location, "log", f"number-{number:010d}"))

    def changes(self, path: str) -> tuple[int, bool, set[tuple]]:
        """(number of the next run, must the table be made anew, files to read) for the input files now under `path`.

        A file that is gone, or was replaced under its old name, calls for a new
        table from all files. Otherwise the files that came since are enough.
        """
        log, now = self.log(), input_files(self.spark, path)
        known = {tuple(f) for r in log for f in r["files"]}
        anew = not log or bool(known - now)
        return (log[-1]["number"] + 1 if log else 0), anew, now if anew else now - known
