"""Relational operators Spark lacks as one call, composed from DataFrame built-ins."""
