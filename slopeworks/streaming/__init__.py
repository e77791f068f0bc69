"""Structured Streaming jobs.

Each job is a class backed by one folder that holds its checkpoint and output. ``start`` runs the
job on a stream, resuming from that checkpoint, and the other methods read its output.
"""
