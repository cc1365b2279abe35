"""Typed transforms, key enforcement, integrity checks and ordinal operators."""
