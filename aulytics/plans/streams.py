"""Streaming and incremental queries over the stored tables.

Each function runs its stream on everything available (a durable
checkpoint keeps exactly-once progress between runs) and returns the
current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulytics.streaming import jobs


def activity_stream_learning_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-student daily learning minutes from the activity stream."""
    return jobs.activity_stream_learning_minutes(spark, data_dir)


def attendance_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily attendance rate from the attendance stream."""
    return jobs.attendance_stream_daily(spark, data_dir)


def risk_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-level change alerts from the stream of scorings."""
    return jobs.risk_alert_stream(spark, data_dir)


def grade_anomaly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current anomaly verdict per student from the grade stream."""
    return jobs.grade_anomaly_stream(spark, data_dir)


def student_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-student features maintained incrementally from three streams."""
    return jobs.student_features_incremental(spark, data_dir)


def risk_predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's latest risk scoring, merged batch by batch."""
    return jobs.risk_predictions_upsert(spark, data_dir)
