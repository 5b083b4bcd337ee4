"""Structured Streaming variants of the sign-in, request and listening jobs."""
