"""Reading tables and landed text; writing delimited text."""
