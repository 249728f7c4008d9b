"""Readers and writers for input tables, CSV deliveries and stored outputs."""
