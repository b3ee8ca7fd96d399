"""Reports over a table directory: a warehouse's production or raw layer, or a snapshot.

The fact table grain is one row per event mention. Unless a report states otherwise, counts are
mention counts and means weight each event by its number of mentions. If ``period`` is omitted, it
defaults to the full calendar range.
"""
