"""Readers: stored tables, raw feed lines, manifests, archives, lakes and label tables."""
