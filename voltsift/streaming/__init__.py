"""Structured Streaming jobs, built from the same operators as the batch jobs.

Each call processes all available files and returns the stored result. Calling it again with the same
``output_dir`` resumes from the checkpoint, so it can be scheduled as often as deliveries arrive.
"""
