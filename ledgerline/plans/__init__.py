"""Analyses and reports: functions of DataFrames, plus jobs of ``(spark, root)``."""
