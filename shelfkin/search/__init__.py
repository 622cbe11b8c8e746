"""Nearest-neighbour search over vectors and texts."""
