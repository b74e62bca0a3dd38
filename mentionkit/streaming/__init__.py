"""Structured Streaming jobs over folders of batch files.

Each job reads a landing folder as a file stream, keeps its running state in a
checkpoint folder, and writes its result with exactly-once semantics, so it can
be stopped and restarted at any point. ``run_once`` jobs process whatever is
available and stop (``trigger(availableNow=True)``), which is how a scheduler
runs them; the same code runs continuously with another trigger.
"""
