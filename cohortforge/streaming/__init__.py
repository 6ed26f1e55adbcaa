"""Structured Streaming jobs that keep recording measures current as scorings arrive."""
