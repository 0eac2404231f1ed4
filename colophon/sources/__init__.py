"""Readers for the input tables and the files uploaded by conference chairs."""
