"""Readers and writers: scene indexes, manifests, object listings, rasters."""
