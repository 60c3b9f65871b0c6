"""Reusable DataFrame transforms shared by the streams, jobs and reports."""
