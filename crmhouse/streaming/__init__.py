"""Structured Streaming jobs over arriving extract files.

Each job reads a folder where extract files land (Parquet, declared schema), processes them in
micro-batches and keeps its progress in a checkpoint folder, so a stopped job resumes where it
stopped. Sinks are written so that replaying a micro-batch after a failure gives the same tables.
"""
