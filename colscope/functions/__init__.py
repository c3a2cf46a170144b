"""Column-expression builders and the Arrow-batched similarity scorer."""
