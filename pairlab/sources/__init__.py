"""Readers for the project's tables and for folders of image files."""
