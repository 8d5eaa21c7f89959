"""Readers for landing tables, CSV uploads and folders of CSV files."""
