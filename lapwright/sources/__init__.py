"""Readers and writers for source tables, stage tables, race files, reports and scratch space."""
