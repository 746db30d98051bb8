"""DataFrame transformations for delivery, data quality, privacy, operations and sales reports."""
