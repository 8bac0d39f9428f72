"""Readers and writers: platform tables, files, catalog tables and stand-in stores."""
