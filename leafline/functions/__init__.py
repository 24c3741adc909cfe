"""Column expressions: parsing, validation rules, calendar, file names and geometry."""
