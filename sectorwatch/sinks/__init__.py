"""Writers: partitioned Parquet lakes, the raw text zone and the served trend table."""
