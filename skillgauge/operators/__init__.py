"""DataFrame-to-DataFrame building blocks. None of them performs I/O."""
