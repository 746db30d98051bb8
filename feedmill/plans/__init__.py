"""Batch jobs that read an input root and maintain the zones and reference tables."""
