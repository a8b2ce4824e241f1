"""Warehouse specs and their full and incremental refresh plans."""
