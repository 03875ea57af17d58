"""Reusable DataFrame operators for building the named analyses and jobs."""
