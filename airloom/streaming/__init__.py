"""Structured Streaming jobs that keep the study's tables up to date.

No job sets a watermark, so late rows are never dropped and results do not depend on micro-batch boundaries
or arrival order. Each class consumes any streaming DataFrame through ``follow`` and can be queried with
``read`` at any time. Its companion job streams the delivered files of a source table into it.
"""
