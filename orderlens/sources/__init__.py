"""Typed reads of the stored model and the raw landing feeds."""
