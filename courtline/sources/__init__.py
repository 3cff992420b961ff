"""Readers and writers: landed log tables, standings files, CSV exports."""
