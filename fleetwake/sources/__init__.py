"""Readers and writers for source objects, lake folders and warehouse tables."""
