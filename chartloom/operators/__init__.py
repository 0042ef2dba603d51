"""Generic DataFrame operators that stay exact and parallel under skew, such as one key with a third of the rows."""
