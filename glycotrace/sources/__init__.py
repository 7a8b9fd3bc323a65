"""Readers and writers for the study tables, uploaded CSV files and stored web pages."""
