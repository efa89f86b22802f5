"""Raw tables, CSV snapshot folders, Parquet and CSV sinks, the snapshot catalog."""
