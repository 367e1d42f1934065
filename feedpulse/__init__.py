"""Engagement analytics for social-media accounts, built on DataFrames and Structured Streaming."""

__version__ = "0.1.0"
