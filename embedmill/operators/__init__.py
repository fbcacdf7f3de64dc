"""DataFrame-to-DataFrame transformations that write no output of their own."""
