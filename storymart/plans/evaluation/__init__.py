"""Predefined evaluation jobs and their SQL definitions."""
