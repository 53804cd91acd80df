"""Warehouse tables and the loads that fill and publish them."""
