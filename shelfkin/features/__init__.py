"""Feature definitions for products, purchases and trips, and the keyed tables that store them."""
