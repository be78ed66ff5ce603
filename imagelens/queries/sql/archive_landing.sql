SELECT * EXCLUDE (dataset) FROM file_checksums
