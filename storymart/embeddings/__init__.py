"""Build embedding texts for groups, encode them and store the vectors."""
