"""Readers for the landing folder, its text files and workbooks, and the source tables."""
