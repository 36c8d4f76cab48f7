"""The warehouse schema: an order-line fact table and eight dimensions with surrogate keys."""
