"""Spark jobs that turn raw app-store listings and user reviews into analytics tables."""

__version__ = "0.1.0"
