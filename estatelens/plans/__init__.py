"""plans of estatelens."""
