"""Scans and sinks: archive files, training lists, XML files and layer tables."""
