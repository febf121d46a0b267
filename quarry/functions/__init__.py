"""Column expressions: text splitting and cleaning, date parsing and rendering, value coercion, similarity."""
