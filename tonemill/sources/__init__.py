"""Readers and writers for the files, folders and tables that the jobs use."""
