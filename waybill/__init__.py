"""waybill: last-mile parcel delivery analytics on Spark.

The package turns raw carrier exports (deliveries, base registry, stalled and
retained parcel lists, claims, complaints, routes, daily base indicators) into
typed tables and operational reports: on-time performance, stalled and
retained backlogs, fines and claim costs, missed scans, streaks, trend scores,
rankings and data-quality audits.

Layout:

* ``waybill.functions`` -- column expressions (keys, flags, money and date
  parsing, calendar rules). Pure ``Column -> Column`` helpers, JVM-side.
* ``waybill.operators`` -- reusable ``DataFrame -> DataFrame`` transforms
  (dimension lookups, deduplication, event reductions, streaks, ranking).
* ``waybill.sources`` / ``waybill.sinks`` -- reading tables and exports,
  writing extracts, versioned reports and histories.
* ``waybill.plans`` -- the report jobs. Each ``run_*`` function takes
  ``(spark, data_dir, **params)`` and returns a DataFrame.
* ``waybill.streaming`` -- incremental refresh with Structured Streaming.
"""

__version__ = "0.1.0"
