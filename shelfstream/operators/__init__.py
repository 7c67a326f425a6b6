"""DataFrame-to-DataFrame transformations, independent of any source or sink."""
