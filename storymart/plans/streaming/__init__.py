"""Predefined streaming jobs and their SQL definitions."""
