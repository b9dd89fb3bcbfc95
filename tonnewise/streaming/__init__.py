"""Streaming jobs that incrementally update a stored table as files are added to a source table.

Each call processes all available files and returns the table. Calling it again with the same ``output`` resumes
from the checkpoint. No watermarks are used, because corrections must be applied no matter how late they arrive.
"""
