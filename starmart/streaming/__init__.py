"""Tables maintained incrementally with Structured Streaming.

Input may arrive out of order and any batch may be delivered twice. The feeds have no bound on lateness, so there
are no watermarks and late data is never dropped.
"""
