"""cohortlens: Spark-native analytics for cohorts of professional profiles.

The package reads rosters of profile links, raw lookup responses and landed
profile files, flattens nested education and work histories into an
analysis-ready table, maintains a document collection of flattened profiles in
bulk, and ranks similar alumni for each current student.  Every job is a
DataFrame plan so that it scales with the cluster.

Layout:

* ``functions``  Column -> Column expressions (cohort ids, stripping, education
  and experience summaries, JSON kinds).
* ``sources``    table readers and scans of raw files.
* ``operators``  DataFrame -> DataFrame building blocks (flattening, routing,
  matching, analytics, collection maintenance, graph components).
* ``plans``      end-to-end jobs that write their outputs (extract, load,
  repair, collection rewrites).
* ``streaming``  Structured Streaming versions of the load and audit jobs.
* ``queries``    one ``(spark, table_dir) -> DataFrame`` entry point per named
  query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "queries"]
