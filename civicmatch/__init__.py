"""civicmatch: cleaning, recipient resolution and policy-area classification of
public grant records as Spark DataFrame jobs.

Layout:
  sources/    table scans, column guards, HTML and JSON extraction of crawled inputs
  functions/  column expressions (normalisers, parsers) and Arrow-batched helpers
  operators/  reusable DataFrame -> DataFrame operators with column names as parameters
  plans/      named jobs: functions of (spark, data_dir) that read the raw tables
  streaming/  incremental, resumable enrichment and register refresh
"""

__version__ = "0.1.0"
