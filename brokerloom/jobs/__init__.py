"""Batch jobs that update a warehouse or publish files."""
