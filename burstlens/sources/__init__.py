"""Readers and writers for dumps, feeds, label sheets, feature tables and published items."""
