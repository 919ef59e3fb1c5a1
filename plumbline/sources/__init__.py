"""Readers and writers for catalog tables, config files, landing folders, reports and state."""
