"""DataFrame transformations parameterised by column name.

Raw data may be arbitrarily skewed, so it is only aggregated, or joined with its hot keys salted.
Window functions run on *daily* tables, which have one row per key and date. This bounds each window partition
by the number of calendar days, regardless of the number of underlying bookings.
"""
