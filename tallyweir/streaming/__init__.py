"""Structured Streaming jobs. Each resumes exactly where it left off after any stop or crash."""
