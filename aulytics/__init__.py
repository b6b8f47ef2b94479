"""Spark-native analytics for a school platform.

The package turns the platform's raw tables (users, assignments, grades,
attendance, activity, performance snapshots, questions and stored risk
scores) into per-student features, grade-sequence analytics, rule scores,
trained Spark ML models, evaluation reports and streaming aggregates.

Layout:
  sources/    declared table schemas, loaders, snapshots
  functions/  column expressions (rules, text, dates)
  operators/  DataFrame -> DataFrame building blocks
  models/     Spark ML training and scoring jobs
  plans/      one function per named query: (spark, data_dir) -> DataFrame
  streaming/  Structured Streaming and incremental jobs
"""

__version__ = "0.1.0"
