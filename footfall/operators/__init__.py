"""Analyses implemented as DataFrame transformations. They do not read or write user data."""
