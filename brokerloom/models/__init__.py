"""Scoring and clustering models for customers and affiliates."""
