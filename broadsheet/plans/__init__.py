"""Scheduled batch jobs that compose operators and write their results."""
