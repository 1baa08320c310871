"""Predefined embedding jobs and their SQL definitions."""
