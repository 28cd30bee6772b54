"""hirescope: Spark jobs for job-posting and social-post analytics.

Subpackages:

* ``functions``  column expressions (parsers, keyword rules, scores)
* ``sources``    explicit schemas, table readers and feed ingestion
* ``operators``  DataFrame operators (cleaning, ranking, profiling, sampling,
  text, features, models)
* ``plans``      the reports and pipelines, each a function of
  ``(spark, base_dir)`` returning a DataFrame
* ``streaming``  Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
