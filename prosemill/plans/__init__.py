"""Restartable jobs that each read a source, write an output and report counts."""
