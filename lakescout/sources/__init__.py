"""Readers and writers for input tables, storage, the catalog store and relational databases."""
