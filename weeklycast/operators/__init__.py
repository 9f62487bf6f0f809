"""DataFrame-to-DataFrame building blocks, chainable with ``DataFrame.transform``."""
