"""Structured Streaming jobs that update warehouse tables as reports and change messages arrive.

Each job takes streaming DataFrames from any source and returns a writer. The caller sets the trigger and starts it.
No job uses a watermark, because reports can arrive months late and must still be processed.
"""
