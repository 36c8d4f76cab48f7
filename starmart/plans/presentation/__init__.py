"""The presentation star schema: an order line fact table and nine natural-key dimensions maintained by upsert.

Raw feeds are read as is. Strings are never trimmed or case-normalized, and an unparseable value causes its row
to be rejected instead of being coerced to null.
"""
