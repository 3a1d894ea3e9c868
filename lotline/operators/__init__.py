"""Generic DataFrame operators, independent of the property data domain.

All are designed for heavy data skew: a single key may account for a third of all rows.
"""
