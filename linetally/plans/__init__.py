"""End-to-end queries over a folder of line tables, and file-to-file jobs."""
