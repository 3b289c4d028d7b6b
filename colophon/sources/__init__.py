"""Readers and writers for files, directories and catalog tables."""
