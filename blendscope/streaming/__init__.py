"""Incremental and streaming maintenance of the accuracy table and error log."""
