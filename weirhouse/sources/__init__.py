"""Readers and writers: zip archives, CSV, declared schemas and safe table overwrites."""
