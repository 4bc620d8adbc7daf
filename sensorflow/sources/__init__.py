"""Readers and writers: the stored topic, landed files, the archive, the dimension, sinks."""
