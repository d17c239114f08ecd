"""Readers and writers: the listing schema, tables, CSV folders, raw lines."""
