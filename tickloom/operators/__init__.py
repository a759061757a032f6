"""DataFrame-to-DataFrame transformations. None of them writes output or starts a stream."""
