"""Readers: project tables, the log stream, IP ranges and job configuration."""
