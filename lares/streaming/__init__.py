"""Incremental and streaming jobs: text ingest, fieldwork monitor, live demand, upserts.

Every job keeps its progress in a checkpoint (or commit log) under a folder it
is given, writes each micro-batch idempotently (a replayed batch overwrites its
own output) and can be stopped and restarted without losing or repeating input.
"""
