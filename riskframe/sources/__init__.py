"""Readers and writers: input tables, CSV files, job outputs and tables written in batches."""
