"""Structured Streaming jobs for incoming roll edits and address features.

Edits can reach the log months late and must still be processed, so no job sets a watermark. Results
do not depend on arrival order, batch boundaries or restarts.
"""
