"""Incrementally update tables from files as they arrive."""
