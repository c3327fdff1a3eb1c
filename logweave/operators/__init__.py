"""Generic DataFrame transformations, independent of the exam platform."""
