"""A Spark warehouse of user stories, with data audits, embedding evaluation and ticket search."""

__version__ = "0.1.0"
