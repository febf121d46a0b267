"""Incremental versions of the jobs: each reads a file stream, keeps its progress in a checkpoint
folder, and writes its output so that a stop and restart neither loses nor repeats input."""
