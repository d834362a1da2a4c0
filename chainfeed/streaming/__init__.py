"""Streaming feed jobs and monitors over newly landed messages and frames."""
