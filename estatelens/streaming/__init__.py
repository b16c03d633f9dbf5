"""streaming of estatelens."""
