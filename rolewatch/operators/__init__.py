"""DataFrame-to-DataFrame transformations that implement the business rules."""
