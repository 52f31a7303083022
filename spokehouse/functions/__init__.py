"""Column expressions for data cleaning, date handling and common measures."""
