"""Readers for the raw feeds: tables, folders and file formats."""
