"""Readers and writers: delimited files, stored text objects and message topics."""
