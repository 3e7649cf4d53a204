"""Query plan building blocks that tolerate data skew."""
