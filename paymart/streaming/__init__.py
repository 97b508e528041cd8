"""Structured Streaming versions of staging and monitoring.

Each job takes a streaming DataFrame of source transaction rows (from files landing in a
folder, a message queue, or any other streaming source) and keeps stored tables current.
Results do not depend on how arrivals are cut into micro-batches: within a micro-batch,
rows are applied in ``replicated_at`` order with set operations that give the same result
as applying them one by one. Progress is kept in a checkpoint folder, so a restarted query
resumes where it stopped without losing or repeating writes.
"""
