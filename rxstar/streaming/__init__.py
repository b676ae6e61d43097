"""Structured Streaming jobs over arriving sale submissions and sign-in lines."""
