"""Models of normal sensor behaviour, fitted with distributed aggregates."""
