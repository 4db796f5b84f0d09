"""Folders and tables on the file system shared by all executors."""
