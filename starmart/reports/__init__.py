"""Reports on sales, products, deliveries and customers.

Reports that take a `Star` return the same rows whether it is a published warehouse or derived from the feeds.
"""
