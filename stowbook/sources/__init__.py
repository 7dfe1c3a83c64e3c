"""Readers and writers for table folders, named SQL tables and relational databases."""
