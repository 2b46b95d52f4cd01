"""Window functions, quantiles and dominance counts that stay distributed under heavy data skew."""
