"""Predefined search jobs and their SQL definitions."""
