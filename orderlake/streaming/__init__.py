"""Structured Streaming jobs that keep the fact and its reports current as files land."""
