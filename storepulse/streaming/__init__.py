"""Structured Streaming jobs. Each processes all data that has arrived since its last run, then stops.

Rerunning a job with the same output directory resumes from the checkpoint stored there. Reviews can arrive
months late and must not be dropped, so no job uses a watermark. `sql/` contains independent DuckDB
reference queries for the final tables, which the tests compare against.
"""
