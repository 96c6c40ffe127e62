"""DataFrame-to-DataFrame transformations that are independent of where the input is stored."""
