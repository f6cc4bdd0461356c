"""Generic DataFrame transformations that are independent of the sales model.

Each is designed to handle data skew, where one key accounts for a large share of all rows.
"""
