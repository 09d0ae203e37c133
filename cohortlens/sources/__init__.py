"""Readers and writers of the input tables and job outputs."""
