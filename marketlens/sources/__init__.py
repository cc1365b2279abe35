"""Staging readers and the versioned table store."""
