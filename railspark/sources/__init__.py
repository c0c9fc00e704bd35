"""Readers for landed tables, raw feed files, the catalogue and overrides, plus sinks."""
