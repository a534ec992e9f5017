"""Readers of feed data: landed tables, CSV feed files and zipped feeds."""
