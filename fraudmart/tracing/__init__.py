"""Standalone jobs for each step of the nightly run, for tracing an unexpected result back to its source.

The nightly run does not persist staging tables. These jobs reproduce its intermediate results by
calling the same functions.
"""
