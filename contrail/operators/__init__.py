"""Generic DataFrame operators: dimension builders, slowly changing dimensions and quality checks."""
