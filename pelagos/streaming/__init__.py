"""Incremental maintenance of the atlas tables as inputs keep landing."""
