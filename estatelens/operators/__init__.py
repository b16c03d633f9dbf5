"""operators of estatelens."""
