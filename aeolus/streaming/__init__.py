"""Structured Streaming jobs: stateless appends to checkpointed file sinks."""
