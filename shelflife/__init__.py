"""shelflife: Spark jobs for a marketplace of near-expiry food.

Prices fall as expiry approaches; customers lock prices in a cart, check out,
and set discount alerts; sellers and admins move orders through a lifecycle.
Every job here is a DataFrame plan over whole tables with exact decimal money
and an explicit as-of time in place of a wall clock.
"""

from shelflife.sources.tables import Store, load_store

__all__ = ["Store", "load_store"]
