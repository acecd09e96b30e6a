"""Readers and writers for text formats, dataset tables and tables maintained by jobs."""
