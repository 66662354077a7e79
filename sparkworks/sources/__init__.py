"""Readers and writers: delimited text, JSON lines, LIBSVM, plain text and tuples."""
