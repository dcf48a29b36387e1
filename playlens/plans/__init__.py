"""Business logic for the game store's data, expressed as DataFrame transformations."""
