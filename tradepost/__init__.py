"""tradepost: Spark-native jobs for second-hand phone marketplace listings.

The package turns stored search and detail pages into listing records, cleans
and enriches them, tracks them through hourly snapshots and keyed daily
merges, gates and profiles their quality, and reads and writes the CSV, JSON
and Parquet layouts the listings travel in.  Every operator is a function from
DataFrames (or Columns) to DataFrames, so Catalyst plans, prunes and
parallelises the whole job.
"""

__version__ = "0.1.0"
