"""Queries over an encyclopedia graph and an entity knowledge base."""
