"""Readers and writers for feed directories, table directories, raw releases and job outputs."""
