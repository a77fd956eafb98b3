"""Generic DataFrame transformations, independent of the academic records domain."""
