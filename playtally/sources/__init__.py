"""Readers and writers for input tables, the topic, keyed tables, SQL databases and scratch space."""
