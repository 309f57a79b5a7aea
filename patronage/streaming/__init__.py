"""Incremental processing of newly arriving transactions."""
