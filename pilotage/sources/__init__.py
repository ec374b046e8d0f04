"""Readers and writers: declared-schema scans, bronze runs, raw loads, publication."""
