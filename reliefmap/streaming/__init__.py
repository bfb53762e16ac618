"""Structured Streaming jobs over the request log and raster deliveries.

Every job reads with a fixed schema, writes to a sink whose commits are tied to
a checkpoint, and so resumes after a stop without losing or repeating output.
"""
