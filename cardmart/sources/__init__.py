"""Readers and writers: landing folders, Parquet tables, versioned targets and databases."""
