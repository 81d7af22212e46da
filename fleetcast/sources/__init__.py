"""Readers with explicit schemas, and partitioned output tables."""
