"""DataFrame transformations for claim processing, and the batch jobs built from them."""
