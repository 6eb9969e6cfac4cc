"""Incremental jobs with Structured Streaming: scene selection and scene completeness."""
