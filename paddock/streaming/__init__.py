"""Structured Streaming jobs: files arriving in a watched folder are loaded
micro-batch by micro-batch with the same shaping and upserts as the batch
jobs, and progress is kept in a checkpoint so a restart neither skips nor
repeats a file."""
