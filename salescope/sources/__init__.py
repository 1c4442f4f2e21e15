"""Readers and validators for sales lines and uploaded sales files."""
