"""Readers and writers: input tables, CSV feeds, stored tables and databases."""
