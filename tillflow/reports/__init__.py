"""Batch reports: functions that transform event or fact DataFrames into a result DataFrame."""
