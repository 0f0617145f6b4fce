"""Generic DataFrame operators, independent of the bank's table schemas."""
