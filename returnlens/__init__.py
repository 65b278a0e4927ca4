"""returnlens: investment-return tracking on Spark.

Share quotes and economic indicator series arrive as records of two message
topics (or as raw API responses). The library turns them into observations,
keeps each instrument's latest value, measures it against a frozen baseline,
and compares an equal-weight share portfolio with US dollars and fixed-term
deposits day by day. Everything is expressed with DataFrame and Structured
Streaming operators, so the same transforms run as batch jobs or incrementally.

Layout:

- ``functions``: column expressions (JSON field parsing, dates, return math,
  text normalisation).
- ``sources``: readers for topic records, landed payloads and baselines.
- ``sinks``: writers for results, baselines, run logs and topics.
- ``operators``: reusable DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end queries, each a function of ``(spark, tables_dir)``.
- ``streaming``: incremental versions of the ingest and report jobs.
"""

__version__ = "0.1.0"
