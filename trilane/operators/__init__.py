"""Generic DataFrame transformations, independent of the traffic domain.

All operators are exact and designed for skewed inputs where one key may hold a third of all rows.
"""
