"""Readers and writers: landed tables, delimited files, GeoJSON, pages, catalogs, layer files."""
