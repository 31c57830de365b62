"""Spark MLlib models trained on historical job market data."""
