"""Predefined warehouse jobs and their SQL definitions."""
