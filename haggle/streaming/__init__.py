"""Structured Streaming jobs that incrementally update the output tables.

Pages and deliveries can arrive days or months late and must still be processed, so no job uses a watermark. Each job
stores its checkpoint and tables under one path; restarting with that path neither loses nor duplicates rows.
"""
