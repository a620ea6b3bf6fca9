"""Declared input schemas, loaders and sinks."""
