"""Serving layer: the balance dashboard's four datasets and the views built on them."""
