"""Readers and writers for manifests, archives, staged files and store tables."""
