"""Building blocks that keep joins, sorts and quantiles distributed under key skew."""
