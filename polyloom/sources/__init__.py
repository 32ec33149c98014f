"""Readers and writers for tables, delimited text, quoted CSV, JSON and range-partitioned layouts."""
