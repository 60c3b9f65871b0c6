"""Jobs that write lake tables, including the scheduled hourly, live and nightly runs."""
