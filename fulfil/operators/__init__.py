"""Analytics operators, each implemented as a DataFrame transformation."""
