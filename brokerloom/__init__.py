"""Spark jobs for a retail trading platform: ingestion, warehouse loading, reporting and segmentation."""

__version__ = "0.1.0"
