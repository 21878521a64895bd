"""Continuously updated counts and rankings over arriving line files."""
