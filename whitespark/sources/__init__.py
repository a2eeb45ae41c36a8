"""Readers and writers: the review export, rule tables, pages and snapshots."""
