"""Readers and decoders for topic frames, files, captured changes and catalog tables."""
