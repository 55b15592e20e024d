"""Readers and writers for input folders, CSV deliveries and stored tables."""
