"""The story warehouse, which models tasks as nodes and groups them by user story."""
