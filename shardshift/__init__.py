"""shardshift: re-lay out and migrate large tables with Spark, verified end to end.

The library copies tables from files, a catalog or JDBC in parallel hash
slices, rewrites them into hash-bucketed layouts, proves the copy complete,
correctly placed and constraint-clean, orders work by lineage, refreshes
statistics and publishes the result under the original name, with dry runs,
resume and rollback.  Everything runs as DataFrame / SQL jobs.
"""

__version__ = "0.1.0"
