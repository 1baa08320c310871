"""Retrieval of past story groups relevant to a support ticket, and evaluation of retrieval quality."""
