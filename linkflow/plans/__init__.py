"""Query plan patterns that handle data skew from hot keys and tolerate executor loss."""
