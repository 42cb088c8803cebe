"""Readers and writers for input folders, stored tables, device databases and taxonomy responses."""
