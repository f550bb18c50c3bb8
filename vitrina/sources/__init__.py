"""Readers: named tables, line files with lineage, mixed-encoding CSV,
workbooks and a time-sliced HTTP source."""
