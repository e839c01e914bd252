"""Structured Streaming jobs: topic archiving, live air-weather pairing, forecast views.

Every job keeps its checkpoint in the shared checkpoint folder and writes through an
exactly-once or idempotent sink, so a restart after a stop or a lost executor neither
loses nor duplicates rows.
"""
