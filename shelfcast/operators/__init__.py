"""DataFrame transformations.

Unless an operator states that it accepts raw stored rows, it expects deduplicated input with one row per
key, as returned by ``RetailTables``. Each series (a store and product pair) then has at most one row per
calendar day, so per-series windows and groups stay small regardless of store or product skew.
"""
