"""Structured Streaming versions of the core analyses, for exports that arrive continuously.

Each stream is started with a checkpoint folder, so a stopped query resumes
from its saved offsets and state without double counting; sinks are written
idempotently per micro-batch id. `run_*` helpers process everything available
(`availableNow`) and return the resulting table.
"""
