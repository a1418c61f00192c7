"""Structured Streaming jobs over the manually entered order feed and the invoice change log.

Entries can be redelivered or arrive late, and none may be dropped, so no job uses a watermark.
Each job produces the same tables regardless of batching, input order or restarts.
"""
