"""The five daily reports, the digest that combines them, and their underlying tables."""
