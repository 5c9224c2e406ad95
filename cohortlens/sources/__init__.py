"""Readers and writers: declared schemas, CSV, JSON documents and incrementally loaded tables."""
