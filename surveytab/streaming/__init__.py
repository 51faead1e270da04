"""Structured Streaming jobs: person-row ingest, running tallies and record parsing.

Each job reads new files as they land, does its work per micro-batch, and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off.  Their results equal the batch jobs whatever the batching.
"""
