"""Short-term rental market analytics on Apache Spark.

`functions` holds column expressions, `sources` readers and writers,
`operators` reusable plans (latest row per key, exact quantiles, ranks,
neighbours, components), `plans` the jobs and reports, and `streaming` the
Structured Streaming jobs. Every job takes DataFrames or paths and returns
DataFrames; nothing holds a global session.
"""
