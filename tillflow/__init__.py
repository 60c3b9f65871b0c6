"""Spark pipelines that turn retail event feeds into validated facts, employee history and regional profit reports."""
