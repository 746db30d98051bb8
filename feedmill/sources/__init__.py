"""Readers and writers: input files, message logs, zones and reference tables."""
