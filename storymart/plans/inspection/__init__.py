"""Predefined inspection jobs and their SQL definitions."""
