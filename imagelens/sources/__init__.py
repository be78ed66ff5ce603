"""Readers and writers: input tables, archives, DICOM files and stored results."""
